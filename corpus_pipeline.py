"""Preparing a training corpus: from raw documents to token lists, in stages that can be rerun one by one.

Each stage reads all that the one before it kept. Its result is written to the shared folder and
read again, so a failed stage starts from a table and not from the beginning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.llm.byte_pairs import encode_texts, read_file
from tablewright.llm.decontaminate import remove_contaminated
from tablewright.llm.line_dedup import drop_shared_lines
from tablewright.llm.quality_rules import keep_good
from tablewright.llm.queries import BYTE_RANKS, vocabulary
from tablewright.llm.simhash import keep_one_of_each
from tablewright.session import work_path
from tablewright.sources.tables import read_table


def quality(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return keep_good(docs)


def shared_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without the lines that many of them share; ``n_chars``, if there, follows the new text."""
    cleaned = drop_shared_lines(docs, with_counts=False)
    if "n_chars" not in docs.columns:
        return cleaned
    return cleaned.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))


def near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near copies."""
    return keep_one_of_each(docs)


def benchmark(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without passages of the benchmark."""
    return remove_contaminated(docs, read_table(spark, root, "benchmark"))


def tokens(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Byte-level BPE tokens in place of the text."""
    return encode_texts(docs, read_file(vocabulary(BYTE_RANKS)))


STAGES = [
    ("quality rules", quality),
    ("line dedup", shared_lines),
    ("near-copy removal", near_copies),
    ("benchmark decontamination", benchmark),
    ("byte-level BPE", tokens),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the table ``documents``."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        path = work_path(spark, "corpus-" + name.replace(" ", "-"))
        stage(spark, docs, root).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
