"""Random price paths, drawn on all tasks and the same however rows are spread."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame


def simulated_returns(stats: DataFrame, key: str, mean: str, deviation: str, shares: list[float], paths: int = 10_000, steps: int = 21, seed: int = 7) -> DataFrame:
    """``stats`` with ``returns``: the quantiles at ``shares`` of the returns of ``paths`` random paths.

    A path has ``steps`` independent normal log returns. ``stats`` has one row per key with their mean and
    deviation. Each key has a random stream of its own, made from ``seed`` and the key's text.
    """

    def simulate(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for name, m, s in zip(batch[key], batch[mean], batch[deviation]):
                own = int.from_bytes(hashlib.sha256(str(name).encode()).digest()[:16], "big")
                walks = np.random.default_rng([seed, own]).normal(m, s, (paths, steps)).sum(axis=1)
                found.append(np.quantile(np.expm1(walks), shares))
            yield batch.assign(returns=pd.Series(found, index=batch.index, dtype=object))

    columns = [f"`{f.name}` {f.dataType.simpleString()}" for f in stats.schema.fields]
    return stats.mapInPandas(simulate, ", ".join([*columns, "returns array<double>"]))
