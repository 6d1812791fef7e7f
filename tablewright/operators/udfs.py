"""A caller's Python functions applied by Spark: per value, per group reduction, per group
table-to-table, and per-partition flat maps with setup. All exchange Arrow batches."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def scalar_udf(fn: Callable, return_type: str) -> Callable[..., Column]:
    """Wrap ``fn(value) -> value`` as a vectorised pandas UDF (applied to whole Arrow batches)."""

    @F.pandas_udf(return_type)
    def run(s: pd.Series) -> pd.Series:
        return s.map(fn)

    return run


def aggregate_udf(fn: Callable[[pd.Series], object], return_type: str) -> Callable[..., Column]:
    """Wrap a reduction ``fn(series) -> scalar`` as a grouped-aggregate pandas UDF, for ``groupBy().agg``."""

    @F.pandas_udf(return_type)
    def run(s: pd.Series) -> object:
        return fn(s)

    return run


@dataclass
class Reduction:
    """A caller's aggregate in parts, so that tasks can reduce their own rows before groups meet.

    ``add(state, values)`` takes an array of further values, ``merge(state, state)`` joins two results,
    and ``finish(state)`` gives the value to return. The order of values and merges must not matter.
    """

    start: Callable[[], object]
    add: Callable[[object, np.ndarray], object]
    merge: Callable[[object, object], object]
    finish: Callable[[object], object] = lambda state: state


def reduce_groups(df: DataFrame, by: list[str], value: str, reduction: Reduction, result_type: str, name: str = "result", held: int = 10_000) -> DataFrame:
    """``by`` and the ``reduction`` of the group's non-null values as column ``name``.

    Each task keeps up to ``held`` states and passes on one for each of its groups, however many rows
    they have. The states of a group are then merged one after another.
    """
    rows = df.where(F.col(value).isNotNull()).select(*by, F.col(value).alias("_value"))
    keys = ", ".join(f"`{c}` {df.schema[c].dataType.simpleString()}" for c in by)
    places = list(range(len(by)))

    def part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        states: dict[tuple, object] = {}

        def packed() -> pa.RecordBatch:
            columns = [pa.array([k[i] for k in states], kinds[i]) for i in places]
            return pa.RecordBatch.from_arrays([*columns, pa.array([pickle.dumps(s) for s in states.values()], pa.binary())], [*by, "_state"])

        for batch in batches:
            kinds = [batch.column(i).type for i in places]
            numbered = pa.table([*[batch.column(i) for i in places], pa.array(np.arange(batch.num_rows))], [*map(str, places), "at"])
            groups = numbered.group_by([str(i) for i in places]).aggregate([("at", "list")])
            values = batch.column("_value").to_numpy(zero_copy_only=False)
            for key, at in zip(zip(*(groups[str(i)].to_pylist() for i in places)), groups["at_list"]):
                states[key] = reduction.add(states[key] if key in states else reduction.start(), values[at.values.to_numpy()])
            if len(states) > held:
                yield packed()
                states = {}
        if states:
            yield packed()

    def whole(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last, state = None, None
        for batch in batches:
            done = []
            for *key, more in zip(*(batch[c] for c in (*by, "_state"))):
                key, more = tuple(None if pd.isna(k) else k for k in key), pickle.loads(more)
                if last == key:
                    state = reduction.merge(state, more)
                    continue
                if last is not None:
                    done.append((*last, reduction.finish(state)))
                last, state = key, more
            if done:
                yield pd.DataFrame(done, columns=[*by, name], dtype=object)
        if last is not None:
            yield pd.DataFrame([(*last, reduction.finish(state))], columns=[*by, name], dtype=object)

    states = rows.mapInArrow(part, f"{keys}, _state binary")
    return states.repartition(*by).sortWithinPartitions(*by).mapInPandas(whole, f"{keys}, `{name}` {result_type}")


def grouped_apply(df: DataFrame, by: list[str], fn: Callable, schema: str, *args, **kwargs) -> DataFrame:
    """Apply ``fn(key, group_frame, *args)`` to each group, returning a frame of ``schema``."""

    def run(key: tuple, pdf: pd.DataFrame) -> pd.DataFrame:
        return fn(key, pdf, *args, **kwargs)

    return df.groupBy(*by).applyInPandas(run, schema)


def flat_map(df: DataFrame, fn: Callable, schema: str, setup: Callable[[], object] | None = None) -> DataFrame:
    """Apply ``fn(batch, context)`` to every Arrow batch of every partition, emitting zero or more rows.

    ``setup`` runs once per task and its result is passed to each call (for example a loaded lookup).
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        context = setup() if setup else None
        for pdf in batches:
            out = fn(pdf, context)
            if out is not None and len(out):
                yield out

    return df.mapInPandas(run, schema)
