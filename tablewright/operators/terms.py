"""Finding thousands of terms in texts at once."""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Rows that a task returns together.
HELD = 50_000


def find_terms(docs: DataFrame, terms: DataFrame, key: str, text: str, term: str = "term", block: int = 200_000) -> DataFrame:
    """One row per document and term that its text holds: ``key``, ``term``, ``occurrences`` and ``first_place``.

    Terms are found as they are, also inside longer words and inside each other. Occurrences of one
    term don't overlap, and ``first_place`` counts characters from 0. Null and empty terms are left out,
    repeated ones count once, and null texts hold nothing.

    An Aho-Corasick automaton reads each text once, however many terms there are. It goes to all
    tasks and holds at most about ``block`` terms; more terms take one pass for each block.
    """
    spark = docs.sparkSession
    wanted = terms.select(F.col(term).alias("term")).where("term <> ''").distinct()
    blocks = max(1, -(-wanted.count() // block))
    kind = docs.schema[key].dataType.simpleString()

    def search(words: list[str]) -> DataFrame:
        automaton = ahocorasick.Automaton()
        for number, word in enumerate(words):
            automaton.add_word(word, number)
        automaton.make_automaton()
        shared = spark.sparkContext.broadcast((automaton, words))

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            automaton, words = shared.value
            lengths = [len(w) for w in words]
            for batch in batches:
                owner, numbers, counts, firsts = [], [], [], []

                def rows() -> pa.RecordBatch:
                    names = pa.array([words[n] for n in numbers], pa.string())
                    return pa.RecordBatch.from_arrays([batch.column("key").take(pa.array(owner, pa.int64())), names, pa.array(counts, pa.int32()), pa.array(firsts, pa.int32())], ["key", "term", "occurrences", "first_place"])

                for i, body in enumerate(batch.column("text").to_pylist()):
                    found: dict[int, list[int]] = {}
                    for end, number in automaton.iter(body or "") if words else ():
                        start = end - lengths[number] + 1
                        if number not in found:
                            found[number] = [1, start, end]
                        elif start > found[number][2]:
                            found[number][0] += 1
                            found[number][2] = end
                    owner += [i] * len(found)
                    numbers += found
                    counts += [x[0] for x in found.values()]
                    firsts += [x[1] for x in found.values()]
                    if len(owner) > HELD:
                        yield rows()
                        owner, numbers, counts, firsts = [], [], [], []
                if owner:
                    yield rows()

        found = docs.select(F.col(key).alias("key"), F.col(text).alias("text")).mapInArrow(run, f"key {kind}, term string, occurrences int, first_place int")
        return found.withColumnRenamed("key", key)

    out = None
    for k in range(blocks):
        part = wanted.where(F.pmod(F.xxhash64("term"), F.lit(blocks)) == k)
        found = search([r.term for r in part.collect()])
        out = found if out is None else out.union(found)
    return out
