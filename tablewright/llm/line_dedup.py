"""Removing lines that many documents share, such as licence notes, menus and footers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITE_SPACE = "\x20\x09\x0a\x0b\x0c\x0d"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def line_key(line: Column) -> Column:
    """A line without white space at its ends and with A-Z in lower case."""
    padded = (F.ascii(F.substring(line, 1, 1)) <= 32) | (F.ascii(F.substring(line, -1, 1)) <= 32)
    bare = F.when(padded, F.btrim(line, F.lit(WHITE_SPACE))).otherwise(line)
    # On ASCII alone lower() changes A-Z only, and is much the faster of the two.
    return F.when(F.octet_length(bare) == F.char_length(bare), F.lower(bare)).otherwise(F.translate(bare, CAPITALS, CAPITALS.lower()))


def drop_shared_lines(docs: DataFrame, min_docs: int = 5, min_chars: int = 40, id_col: str = "doc_id", with_counts: bool = True) -> DataFrame:
    """``docs`` with shared lines removed from ``text``, plus ``n_lines`` (before) and ``n_dropped``.

    A line is shared if its key has ``min_chars`` characters or more and stands in at least
    ``min_docs`` documents. It stays, with any repeats there, in the document with the largest id
    and goes everywhere else. The other lines keep their order. A null or empty text is one empty
    line; a row with a null id counts for no line and keeps all of its own; repeated rows are the
    same document, and texts under one repeated id are told apart by their hash. Columns named as
    the two counts are replaced; without ``with_counts`` all columns but ``text`` stay as they are.

    Lines travel as two 64-bit hashes. Counting goes through one row per line and document, so a
    line that stands in most documents is added up on all tasks before its sums meet. Texts move
    only for the last join, by document, and not at all if few documents lose a line.
    """
    counts = ["n_lines", "n_dropped"] if with_counts else []
    columns = [c for c in docs.columns if c not in counts]
    version = F.xxhash64("text").alias("_version")
    lines = (
        docs.where(F.col(id_col).isNotNull())
        .select(F.col(id_col).alias("_doc"), version, F.posexplode(F.split("text", "\n")).alias("_at", "_line"))
        .where(F.char_length("_line") >= min_chars)
        .withColumn("_key", line_key(F.col("_line")))
        .where(F.char_length("_key") >= min_chars)
        .select("_doc", "_version", "_at", F.xxhash64("_key").alias("_h1"), F.xxhash64(F.lit("second"), "_key").alias("_h2"))
    )
    shared = (
        lines.groupBy("_h1", "_h2", "_doc").agg(F.lit(1).alias("_one"))
        .groupBy("_h1", "_h2").agg(F.count("*").alias("_docs"), F.max("_doc").alias("_keeper"))
        .where(F.col("_docs") >= min_docs)
        .select("_h1", "_h2", "_keeper")
    )
    dropped = (
        lines.join(shared, ["_h1", "_h2"]).where(F.col("_doc") != F.col("_keeper"))
        .groupBy("_doc", "_version").agg(F.collect_set("_at").alias("_gone"))
    )
    rows = docs.select(F.col(id_col).alias("_doc"), version, F.struct(*columns).alias("_row"))  # packed, so that no name can clash
    text = F.col("_row.text")
    parts = F.split(F.coalesce(text, F.lit("")), "\n")
    joined = rows.join(dropped, ["_doc", "_version"], "left").withColumn("_parts", parts)
    stay = F.array_except(F.sequence(F.lit(0), F.size("_parts") - 1), F.col("_gone"))
    kept = F.array_join(F.transform(stay, lambda at: F.get("_parts", at)), "\n")
    found = {"n_lines": F.size("_parts"), "n_dropped": F.when(F.col("_gone").isNull(), 0).otherwise(F.size("_gone"))}
    return joined.select(
        *[F.when(F.col("_gone").isNull(), text).otherwise(kept).alias(c) if c == "text" else F.col("_row").getField(c).alias(c) for c in columns],
        *[found[c].cast("long").alias(c) for c in counts],
    )
