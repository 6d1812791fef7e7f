"""Regular-expression helpers (Java syntax: ``$1`` back-references, ``(?<n>)`` groups, ``(?i)`` flags)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# E-mail address: user name, '@', domain, '.', a 2-4 letter suffix; case-insensitive.
EMAIL_PATTERN = r"(?i)([A-Z0-9._%+-]+)@([A-Z0-9.-]+)\.([A-Z]{2,4})"


def _guarded(c: Column, must_contain: str | None, hit: Column, miss: Column) -> Column:
    """``hit`` only for texts holding ``must_contain`` (a literal every match includes), else ``miss``.

    A substring test is far cheaper than running the regular expression over
    long texts that cannot match.
    """
    if must_contain is None:
        return hit
    return F.when(F.instr(c, must_contain) > 0, hit).otherwise(miss)


def redact(c: Column, pattern: str, token: str, must_contain: str | None = None) -> Column:
    """Replace every non-overlapping match, left to right, with ``token``."""
    replaced = F.regexp_replace(c, pattern, token.replace("\\", "\\\\").replace("$", "\\$"))
    return _guarded(c, must_contain, replaced, c)


def count_matches(c: Column, pattern: str, must_contain: str | None = None) -> Column:
    """Number of non-overlapping matches; 0 for null text."""
    counted = F.coalesce(F.regexp_count(c, F.lit(pattern)), F.lit(0)).cast("int")
    return F.coalesce(_guarded(c, must_contain, counted, F.lit(0)), F.lit(0))


def match_offsets(text_col: str, matches_col: str) -> Column:
    """0-based character offsets of successive, non-overlapping matches.

    Each match is located at or after the end of the previous one, so repeated
    match texts get their own positions.
    """
    return F.expr(
        f"""transform(
              aggregate({matches_col}, named_struct('pos', 1, 'starts', cast(array() as array<int>)),
                (acc, m) -> named_struct(
                  'pos', locate(m, {text_col}, acc.pos) + length(m),
                  'starts', array_append(acc.starts, locate(m, {text_col}, acc.pos) - 1))).starts,
              s -> s)"""
    )


def regex_groups(c: Column, pattern: str, names: list[str]) -> Column:
    """The first match's numbered groups as a struct with the given field names; null fields when no match."""
    found = c.rlike(pattern)
    return F.struct(*[F.when(found, F.regexp_extract(c, pattern, i + 1)).alias(n) for i, n in enumerate(names)])


def first_match(c: Column, pattern: str) -> Column:
    """(match, start, end) of the first match, 0-based offsets; null when there is no match."""
    m = F.regexp_substr(c, F.lit(pattern))
    start = F.regexp_instr(c, F.lit(pattern)) - 1
    return F.when(m.isNotNull(), F.struct(m.alias("match"), start.alias("start"), (start + F.length(m)).alias("end")))


def matches_at_start(c: Column, pattern: str) -> Column:
    """True when the text matches ``pattern`` at its beginning."""
    return c.rlike("^(?:" + pattern + ")")
