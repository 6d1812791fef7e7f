"""Vector scoring, classification metrics, similarity search and fixed-width image records."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def argmax(scores: Column) -> Column:
    """0-based index of the largest element; ties go to the lower index."""
    return (F.array_position(scores, F.array_max(scores)) - 1).cast("int")


def log_softmax_at(scores: Column, index: Column) -> Column:
    """ln(softmax(scores)[index]) computed stably as s[i] - max - ln(sum exp(s - max))."""
    m = F.array_max(scores)
    lse = m + F.log(F.aggregate(scores, F.lit(0.0), lambda acc, x: acc + F.exp(x - m)))
    return F.element_at(scores, index + 1) - lse


def softmax(scores: Column) -> Column:
    m = F.array_max(scores)
    exps = F.transform(scores, lambda x: F.exp(x - m))
    total = F.aggregate(exps, F.lit(0.0), lambda acc, x: acc + x)
    return F.transform(exps, lambda e: e / total)


def classification_metrics(df: DataFrame, scores: str, label: str) -> DataFrame:
    """rows, error rate in percent (100 - 100 * accuracy) and mean cross-entropy of class scores."""
    s = F.col(scores).cast("array<double>")
    scored = df.select(argmax(s).alias("_p"), F.col(label).alias("_y"), (-log_softmax_at(s, F.col(label))).alias("_ce"))
    return scored.agg(
        F.count("*").alias("rows"),
        (F.lit(100.0) - F.lit(100.0) * F.avg((F.col("_p") == F.col("_y")).cast("double"))).alias("error_rate"),
        F.avg("_ce").alias("cross_entropy"),
    )


def dense_logits(vec: Column, weights: list[list[float]], bias: list[float] | None = None) -> Column:
    """logits_k = sum_i x_i * w[i][k] + b_k, one zip-and-sum expression per class (JVM side)."""
    n_in, n_out = len(weights), len(weights[0])
    bias = bias or [0.0] * n_out
    x = vec.cast("array<double>")
    cols = []
    for k in range(n_out):
        wk = F.array(*[F.lit(float(weights[i][k])) for i in range(n_in)])
        dot = F.aggregate(F.zip_with(x, wk, lambda a, b: a * b), F.lit(0.0), lambda acc, t: acc + t)
        cols.append(dot + F.lit(float(bias[k])))
    return F.array(*cols)


def score_dense_softmax(df: DataFrame, key: str, vec: str, weights: list[list[float]], bias: list[float] | None = None) -> DataFrame:
    """Class probabilities of a dense layer plus softmax, and the predicted class."""
    probs = df.select(key, softmax(dense_logits(F.col(vec), weights, bias)).alias("prob"))
    return probs.select(key, argmax(F.col("prob")).alias("predicted"), "prob")


def _best(query: np.ndarray, other: np.ndarray, similarity: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``k`` largest similarities of each query, ties by the smaller ``other``."""
    order = np.lexsort((other, -similarity, query))
    query, other, similarity = query[order], other[order], similarity[order]
    keep = np.arange(len(query)) - np.searchsorted(query, query) < k
    return query[keep], other[keep], similarity[keep]


def top_k_similar(df: DataFrame, key: str, group: str, vec: str, k: int, block_size: int = 32_768, decimals: int = 4, step: int = 1024) -> DataFrame:
    """Each vector's ``k`` most similar vectors (dot product, rounded half-up) within its group.

    Exact and bounded: each group is cut into hash blocks of about ``block_size`` rows, and every two
    blocks meet in a task of their own. A row is copied once per block of its group, so
    blocks are as large as a task holds with ease; the products are formed ``step`` rows at a
    time, and only the best ``k`` of each query leave the task.
    """
    spark = df.sparkSession
    sizes = {r[0]: r[1] for r in df.groupBy(group).count().collect()}
    if not sizes:
        return spark.createDataFrame([], f"{key} bigint, rank int, other_id bigint, similarity double")
    blocks = F.create_map(*[F.lit(x) for g, n in sizes.items() for x in (g, -(-n // block_size))])
    base = df.select(F.col(key).alias("_id"), F.col(group).alias("_g"), F.col(vec).alias("_v"), F.element_at(blocks, F.col(group)).alias("_nb"))
    base = base.withColumn("_b", F.pmod(F.xxhash64("_id"), F.col("_nb")).cast("int"))
    fan = F.explode(F.sequence(F.lit(0), F.col("_nb").cast("int") - 1))
    queries = base.select("_g", F.col("_b").alias("_qb"), fan.alias("_cb"), F.lit(True).alias("_q"), "_id", "_v")
    cands = base.select("_g", fan.alias("_qb"), F.col("_b").alias("_cb"), F.lit(False).alias("_q"), "_id", "_v")
    scale = 10.0 ** decimals

    def block_top(pdf: pd.DataFrame) -> pd.DataFrame:
        sides = [pdf[pdf["_q"]], pdf[~pdf["_q"]]]
        found = []
        if not any(side.empty for side in sides):
            (ids, vectors), (other_ids, others) = [(side["_id"].to_numpy(), np.stack(side["_v"].to_numpy()).astype(np.float64)) for side in sides]
            for start in range(0, len(ids), step):
                own, best = ids[start : start + step], []
                for first in range(0, len(other_ids), 4 * step):
                    near = other_ids[first : first + 4 * step]
                    sims = vectors[start : start + step] @ others[first : first + 4 * step].T
                    sims = np.sign(sims) * np.floor(np.abs(sims) * scale + 0.5) / scale
                    sims[own[:, None] == near[None, :]] = -np.inf
                    least = np.partition(sims, -min(k, len(near)), axis=1)[:, -min(k, len(near))]
                    row, column = np.nonzero((sims >= least[:, None]) & (sims > -np.inf))
                    best.append(_best(own[row], near[column], sims[row, column], k))
                found.append(_best(*map(np.concatenate, zip(*best)), k))
        columns = map(np.concatenate, zip(*found)) if found else ([], [], [])
        return pd.DataFrame(dict(zip(("_id", "other_id", "similarity"), columns)))

    partial = queries.unionByName(cands).groupBy("_g", "_qb", "_cb").applyInPandas(
        block_top, "_id bigint, other_id bigint, similarity double"
    )
    w = Window.partitionBy("_id").orderBy(F.desc("similarity"), F.asc("other_id"))
    ranked = partial.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select(F.col("_id").alias(key), F.col("rank").cast("int"), "other_id", "similarity")


def with_similar_json(pairs: DataFrame, key: str) -> DataFrame:
    """Adds one JSON array per key of its (other_id, similarity) objects in rank order."""
    agg = pairs.groupBy(key).agg(F.array_sort(F.collect_list(F.struct("rank", "other_id", "similarity"))).alias("_l"))
    js = agg.select(key, F.to_json(F.transform("_l", lambda e: F.struct(e["other_id"].alias("other_id"), e["similarity"].alias("similarity")))).alias("similar_json"))
    return pairs.join(js, key)


def decode_image_records(df: DataFrame, key: str, record: str, label: str | None = None, offset: float = 127.5, scale: float = 255.0) -> DataFrame:
    """Fixed-width byte records to float pixel arrays (byte - offset) / scale, in record order."""
    cols = [key] + ([label] if label else [])
    schema = ", ".join([f"{key} bigint"] + ([f"{label} int"] if label else []) + ["pixels array<float>"])

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            records = batch.column("_record")
            data = np.frombuffer(b"".join(records.drop_null().to_pylist()), np.uint8)
            ends = np.cumsum(pc.fill_null(pc.binary_length(records), 0).to_numpy())
            pixels = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], ends]), pa.int32()), pa.array((data.astype(np.float32) - offset) / scale, pa.float32()))
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pixels], [*cols, "pixels"])

    return df.select(*[F.col(c).cast(t).alias(c) for c, t in zip(cols, ("bigint", "int"))], F.col(record).alias("_record")).mapInArrow(decode, schema)


def conv_relu_pool(df: DataFrame, key: str, pixels: str, height: int, width: int, kernel: list[list[float]], bias: float = 0.0, pool: int = 2) -> DataFrame:
    """Zero-padded ('same') convolution, ReLU and non-overlapping max pooling per image, in NumPy batches."""
    kern = np.asarray(kernel, dtype=np.float64)
    kh, kw = kern.shape
    ph, pw = kh // 2, kw // 2

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            if pdf.empty:
                continue
            imgs = np.stack([np.asarray(p, dtype=np.float64) for p in pdf[pixels]]).reshape(-1, height, width)
            padded = np.pad(imgs, ((0, 0), (ph, ph), (pw, pw)))
            conv = np.zeros_like(imgs)
            for a in range(kh):
                for b in range(kw):
                    conv += kern[a, b] * padded[:, a:a + height, b:b + width]
            act = np.maximum(conv + bias, 0.0)
            n = act.shape[0]
            pooled = act[:, : height // pool * pool, : width // pool * pool].reshape(n, height // pool, pool, width // pool, pool).max(axis=(2, 4))
            yield pd.DataFrame({key: pdf[key].to_numpy(), "features": [row.astype(np.float32) for row in pooled.reshape(n, -1)]})

    return df.select(key, pixels).mapInPandas(run, f"{key} bigint, features array<float>")
