"""Jobs that apply the corpus operators to the tables ``documents``, ``benchmark`` and ``labels``.

Each takes the session and the folder of the tables, reads whole tables, and returns one row per
document. Where an operator returns texts or token lists, the job reduces them to counts and
digests, which are small enough to compare between runs.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import work_path
from ..sources.tables import read_table
from .alignment import align_tokenizers
from .byte_pairs import decode_tokens, encode_texts, read_file
from .decontaminate import benchmark_overlap
from .factorisation import learn_quality, score_quality
from .language import identify, learn_languages
from .line_dedup import drop_shared_lines
from .quality_rules import judge_quality
from .repeats import drop_repeated_passages
from .sharding import balanced_shards
from .simhash import near_copies
from .token_counts import count_tokens
from .warc import NAME, read_archives, write_archives

BYTE_RANKS = "byte_bpe_50k.tiktoken"
PIECE_MODEL = "piece_bpe_32k.model"


def vocabulary(name: str) -> str:
    """Path of a tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def digest(text: Column) -> Column:
    return F.sha2(F.coalesce(text, F.lit("")), 256)


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Base counts and the verdict of the quality rules for every document."""
    return judge_quality(read_table(spark, root, "documents"))


def shared_lines_dropped(spark: SparkSession, root: str) -> DataFrame:
    """How many lines each document has and loses as shared lines, and a digest of what stays."""
    cleaned = drop_shared_lines(read_table(spark, root, "documents").select("doc_id", "text"))
    return cleaned.select("doc_id", "n_lines", "n_dropped", digest(F.col("text")).alias("kept_sha256"))


def near_copy_groups(spark: SparkSession, root: str) -> DataFrame:
    """SimHash fingerprint and group of near copies of every document."""
    return near_copies(read_table(spark, root, "documents"))


def benchmark_hits(spark: SparkSession, root: str) -> DataFrame:
    """Which documents hold passages of the benchmark, how much of them, and from how many items."""
    found = benchmark_overlap(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        digest(F.array_join("items", ",")).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"), "longest_run", "first_hit",
    )


def token_round_trip(spark: SparkSession, root: str, ranks: str | None = None) -> DataFrame:
    """Byte-level BPE tokens of every document and the text that they decode to, as counts and digests."""
    table = read_file(ranks or vocabulary(BYTE_RANKS))
    coded = decode_tokens(encode_texts(read_table(spark, root, "documents").select("doc_id", "text"), table), table)
    return coded.select(
        "doc_id", F.size("tokens").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("tokens").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def _fold(folds: int) -> Column:
    """A fixed share of the documents, by a checksum of the id as text."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(folds))


def languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, by a model that has not seen the held-out quarter."""
    docs = read_table(spark, root, "documents").withColumn("held_out", F.coalesce(_fold(4) == 2, F.lit(False)))
    model = learn_languages(docs.where(~F.col("held_out")))
    found = identify(docs, model)
    return found.select("doc_id", F.coalesce(_fold(4) == 2, F.lit(False)).alias("held_out"), "lang_pred", "score", "ambiguous")


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """The chance that each document is of good quality, by a model that has not seen the held-out third."""
    docs = read_table(spark, root, "documents").select("doc_id", "text", "n_chars")
    labels = read_table(spark, root, "labels").where(_fold(3) != 1).select("doc_id", "quality")
    machine = learn_quality(docs, "quality", ("n_chars",), labels=labels)
    scored = score_quality(docs, machine, ("n_chars",))
    return scored.select("doc_id", F.coalesce(_fold(3) == 1, F.lit(False)).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def balanced_byte_shards(spark: SparkSession, root: str) -> DataFrame:
    """Every document's place in eight shards of near-equal bytes."""
    dealt = balanced_shards(read_table(spark, root, "documents"), 8)
    return dealt.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def piece_counts(spark: SparkSession, root: str, model: str | None = None) -> DataFrame:
    """Token count of every document, and which ones exceed a context of 4,096 tokens."""
    counted = count_tokens(read_table(spark, root, "documents"), read_file(model or vocabulary(PIECE_MODEL)))
    return counted.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > 4096).alias("over_limit"))


def repeated_passages_dropped(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document stands earlier in the corpus, and a digest of the rest."""
    left = drop_repeated_passages(read_table(spark, root, "documents"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def tokenizers_aligned(spark: SparkSession, root: str, ranks: str | None = None, model: str | None = None) -> DataFrame:
    """How byte-level BPE and SentencePiece tokens lie over each other in every document, and how usual its pairs are."""
    return align_tokenizers(read_table(spark, root, "documents"), read_file(ranks or vocabulary(BYTE_RANKS)), read_file(model or vocabulary(PIECE_MODEL)))


def pages_archived(spark: SparkSession, root: str) -> DataFrame:
    """Every page as its archive record tells it, after all pages were written to Zstandard archives in the shared folder."""
    path = work_path(spark, "archives")
    write_archives(read_table(spark, root, "pages"), path)
    found = read_archives(spark, path, with_payload=False)
    page_id, refers_to = (F.replace(F.col(c), F.lit(NAME)).try_cast("long").alias(name) for c, name in (("record_id", "page_id"), ("refers_to", "refers_to")))
    return found.select(page_id, "payload_bytes", "payload_digest", "record_type", refers_to, "fault")
