"""Document jobs: e-mail redaction and extraction, token ids, language-model windows, bigram perplexity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import regex
from ..operators import text
from ..sources.tables import read_table

VOCAB_SIZE = 10000


def documents(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "documents")


def redact_emails(spark: SparkSession, root: str, token: str = "[email]") -> DataFrame:
    d = documents(spark, root)
    return d.select(
        "doc_id",
        regex.redact(F.col("text"), regex.EMAIL_PATTERN, token, must_contain="@").alias("text"),
        regex.count_matches(F.col("text"), regex.EMAIL_PATTERN, must_contain="@").alias("emails"),
    )


def extract_emails(spark: SparkSession, root: str) -> DataFrame:
    """Every address in text order with its 0-based character offset and its three parts."""
    d = documents(spark, root).where((F.instr("text", "@") > 0) & F.col("text").rlike(regex.EMAIL_PATTERN))
    p = F.lit(regex.EMAIL_PATTERN)
    d = d.select(
        "doc_id", "text",
        F.regexp_extract_all("text", p, 0).alias("_m"),
        F.regexp_extract_all("text", p, 1).alias("_u"),
        F.regexp_extract_all("text", p, 2).alias("_d"),
        F.regexp_extract_all("text", p, 3).alias("_s"),
    ).withColumn("_o", regex.match_offsets("text", "_m"))
    z = d.select("doc_id", F.posexplode(F.arrays_zip("_m", "_u", "_d", "_s", "_o")).alias("match", "_z"))
    return z.select(
        "doc_id", F.col("match").cast("int"), F.col("_z._o").cast("int").alias("start"),
        F.col("_z._m").alias("address"), F.col("_z._u").alias("username"),
        F.col("_z._d").alias("domain"), F.col("_z._s").alias("suffix"),
    )


def tokens(spark: SparkSession, root: str, vocab_size: int = VOCAB_SIZE) -> DataFrame:
    words = text.word_occurrences(documents(spark, root), "doc_id", "text")
    return text.encode(words, text.vocabulary(words, vocab_size), vocab_size)


def encode_tokens(spark: SparkSession, root: str, vocab_size: int = VOCAB_SIZE) -> DataFrame:
    return tokens(spark, root, vocab_size).select("doc_id", "position", "word", "token_id")


def sequence_windows(spark: SparkSession, root: str, lanes: int = 20, steps_len: int = 20, vocab_size: int = VOCAB_SIZE) -> DataFrame:
    stream = text.token_stream(tokens(spark, root, vocab_size), "doc_id")
    return text.lm_windows(stream, lanes, steps_len)


def bigram_perplexity(spark: SparkSession, root: str, vocab_size: int = VOCAB_SIZE) -> DataFrame:
    """Bigram model on even doc ids, perplexity on odd doc ids (add-one smoothing over V + 1 ids)."""
    docs = documents(spark, root)
    vocab = text.vocabulary(text.word_occurrences(docs, "doc_id", "text"), vocab_size)
    counts = text.pair_counts(docs, "text", F.col("doc_id") % 2 == 0, vocab, vocab_size)
    return text.bigram_perplexity(counts, vocab_size + 1)


# Reference SQL (DuckDB dialect) for the e-mail jobs.
REDACT_EMAILS_SQL = """SELECT doc_id,
  regexp_replace(text, '([A-Za-z0-9._%+-]+)@([A-Za-z0-9.-]+)\\.([A-Za-z]{2,4})', '[email]', 'g') AS text,
  coalesce(len(regexp_extract_all(text, '([A-Za-z0-9._%+-]+)@([A-Za-z0-9.-]+)\\.([A-Za-z]{2,4})')), 0)::INT AS emails
FROM documents"""
