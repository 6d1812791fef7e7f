"""String helpers: white-space trimming, token lists and first tokens."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters Python's str.isspace() treats as white space: Unicode White_Space
# (Java's (?U)\s) plus the ASCII separators \x1c-\x1f.
WHITE_SPACE_CLASS = r"(?U)[\s\x1c-\x1f]"


def strip_ws(c: Column) -> Column:
    """Remove leading and trailing white space (Unicode aware)."""
    return F.regexp_replace(c, rf"^{WHITE_SPACE_CLASS}+|{WHITE_SPACE_CLASS}+$", "")


def is_blank(c: Column) -> Column:
    """True when the text is empty or only white space; null stays null."""
    return ~c.rlike(rf"(?U)[^\s\x1c-\x1f]")


def split_ws(c: Column) -> Column:
    """Maximal runs of non-white-space characters, in order (empty array for blank text)."""
    return F.filter(F.split(c, rf"{WHITE_SPACE_CLASS}+", -1), lambda w: w != "")


def split_trim_tokens(c: Column, sep: str = ",") -> Column:
    """Split on a literal separator, trim each token, drop empty tokens.

    Null input gives an empty array.
    """
    parts = F.split(c, _quote(sep), -1)
    tokens = F.filter(F.transform(parts, strip_ws), lambda t: t != "")
    return F.coalesce(tokens, F.array().cast("array<string>"))


def _quote(sep: str) -> str:
    return "".join("\\" + ch if not ch.isalnum() else ch for ch in sep)


def find_index(c: Column, sub: str) -> Column:
    """0-based position of the first occurrence of ``sub``, -1 when absent (null for null text)."""
    return F.instr(c, sub) - 1


def count_occurrences(c: Column, sub: str) -> Column:
    """Non-overlapping occurrences of the literal ``sub`` (0 for null text)."""
    import re

    return F.coalesce(F.regexp_count(c, F.lit(re.escape(sub).replace("\\ ", " "))), F.lit(0))


def first_token(c: Column, sep: str = ",") -> Column:
    """First token after splitting, trimming and dropping empty tokens; null when there is none."""
    return F.get(split_trim_tokens(c, sep), 0)


def parse_json_or_empty(c: Column, schema: str) -> Column:
    """Parse JSON text with ``schema`` (an array type); malformed or null text gives an empty array."""
    parsed = F.from_json(c, schema, {"mode": "PERMISSIVE"})
    return F.when(parsed.isNull(), F.array().cast(schema)).otherwise(parsed)
