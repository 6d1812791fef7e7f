"""Token counts of a SentencePiece model for texts of any length.

A huge text is encoded in overlapping chunks. Two neighbours are spliced at a place in their
overlap where both start a token and which no piece of the vocabulary can span: the start of a
space after another character. What lies before such a place can't change what comes after it, so
the spliced counts equal those of the whole text. Where an overlap holds no such place, it is
widened and the chunk encoded again.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from . import bytetext as bt

CHUNK, OVERLAP = 32_768, 256
SPACES = " ▁"


class PieceCounter:
    """Counts tokens with one model."""

    def __init__(self, model: bytes) -> None:
        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = (self.model.id_to_piece(i) for i in range(self.model.get_piece_size()))
        self.spaces_only_lead = not any("▁" in piece.lstrip("▁") for piece in pieces)

    def _token_starts(self, text: str, start: int, end: int) -> np.ndarray:
        spans = self.model.encode(text[start:end], return_type="offset_mapping")
        return np.array([span[0] for span in spans["offsets"]], np.int64) + start

    def _splice(self, text: str, before: np.ndarray, after: np.ndarray, start: int) -> int | None:
        """The first place after ``start`` where both chunks start a token that no piece can span."""
        common = np.intersect1d(before[before > start], after) if self.spaces_only_lead else []
        return next((p for p in map(int, common) if text[p] == " " and text[p - 1] not in SPACES), None)

    def count(self, text: str, chunk: int = CHUNK, overlap: int = OVERLAP) -> int:
        if len(text) <= chunk + overlap:
            return len(self.model.encode(text))
        total, start, done, reach = 0, 0, 0, chunk + overlap
        here = self._token_starts(text, 0, reach)
        while reach < len(text):
            follow = reach - overlap
            further = min(follow + chunk + overlap, len(text))
            after = self._token_starts(text, follow, further)
            place = self._splice(text, here, after, follow)
            if place is None:
                overlap *= 4
                reach = min(reach + overlap, len(text))
                here = self._token_starts(text, start, reach)
                continue
            total += int(((here >= done) & (here < place)).sum())
            start, done, reach, here = follow, place, further, after
        return total + int((here >= done).sum())


@lru_cache(maxsize=2)
def _counter(model: bytes) -> PieceCounter:
    return PieceCounter(model)


def count_tokens(docs: DataFrame, model: bytes, id_col: str = "doc_id") -> DataFrame:
    """One row per row of ``docs``: its id, ``n_bytes`` (UTF-8) and ``n_tokens``.

    ``model`` is the content of a SentencePiece model file. No begin or end tokens are counted. A
    null text is an empty one and has no tokens.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(shared.value)
        for batch in bt.slices(batches):
            n_bytes = pc.fill_null(pc.binary_length(batch.column("text")), 0).cast(pa.int64())
            tokens = [counter.count(text or "") for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("id"), n_bytes, pa.array(tokens, pa.int64())], ["id", "n_bytes", "n_tokens"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col).alias("id"), "text").mapInArrow(run, f"id {kind}, n_bytes long, n_tokens long").withColumnRenamed("id", id_col)
