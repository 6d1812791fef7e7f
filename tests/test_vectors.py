import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tablewright.operators import matrix, vectors
from tablewright.plans import vectors as jobs


def _x(root, labelled=False):
    e = pd.read_parquet(f"{root}/embeddings.parquet")
    ok = e.embedding.map(lambda v: v is not None and len(v) == 64 and not any(x is None for x in v))
    if labelled:
        ok &= e.label.notna() & e.label.between(0, 9)
    e = e[ok].sort_values("vec_id")
    return e, np.stack(e.embedding.to_numpy()).astype(np.float64)


def test_gram_matrix(spark, root):
    _, x = _x(root)
    g = np.zeros((64, 64))
    for r in jobs.gram_matrix(spark, root).collect():
        g[r.i, r.j] = r.value
    assert np.allclose(g, x.T @ x, rtol=1e-10, atol=1e-10) and np.allclose(g, g.T)


def test_tall_qr(spark, root):
    _, x = _x(root)
    r = np.zeros((64, 64))
    for row in jobs.tall_qr(spark, root).collect():
        r[row.i, row.j] = row.value
    assert np.allclose(r.T @ r, x.T @ x, rtol=1e-9, atol=1e-9)
    assert np.all(np.diag(r) >= 0) and np.allclose(np.tril(r, -1), 0)


def test_least_squares(spark, root):
    e, x = _x(root, labelled=True)
    a = np.hstack([np.ones((len(x), 1)), x])
    want = np.linalg.lstsq(a, e.label.to_numpy(dtype=float), rcond=None)[0]
    got = sorted(jobs.least_squares_fit(spark, root).collect())
    assert [r.term for r in got] == list(range(-1, 64)) and all(r.rows == len(x) for r in got)
    assert np.allclose([r.coef for r in got], want, rtol=1e-6, atol=1e-8)


def test_least_squares_rank_deficient_gives_least_norm(spark):
    # made-up design for the test: the second column repeats the first
    rows = [(i, [float(i), float(i)], float(2 * i + 1)) for i in range(10)]
    df = spark.createDataFrame(rows, "id bigint, v array<double>, y double")
    coef, n = matrix.least_squares(df, "v", "y", intercept=True)
    a = np.array([[1.0, i, i] for i in range(10)])
    assert n == 10 and np.allclose(coef, np.linalg.pinv(a) @ np.array([2 * i + 1.0 for i in range(10)]), atol=1e-8)


def test_holdout_batches(spark, root):
    e, _ = _x(root, labelled=True)
    got = {r.vec_id: (r.split, r.batch) for r in jobs.holdout_batches(spark, root).collect()}
    for i, vid in enumerate(e.vec_id):
        assert got[vid] == (("validation", None) if i < 100 else ("train", (i - 100) // 64))


def test_top_k_similar_matches_brute_force(spark, root):
    e, x = _x(root, labelled=True)
    got = {}
    for r in jobs.top_k_similar(spark, root, block_size=37).collect():
        got.setdefault(r.vec_id, []).append((r.rank, r.other_id, r.similarity))
    ids, labels = e.vec_id.to_numpy(), e.label.to_numpy()
    sims = x @ x.T
    for i, vid in enumerate(ids):
        cand = [(np.sign(sims[i, j]) * np.floor(abs(sims[i, j]) * 1e4 + 0.5) / 1e4, ids[j]) for j in range(len(ids)) if labels[j] == labels[i] and j != i]
        cand.sort(key=lambda t: (-t[0], t[1]))
        want = [(k + 1, int(o), s) for k, (s, o) in enumerate(cand[:10])]
        assert sorted(got.get(vid, [])) == [(k, o, s) for k, o, s in want]


def test_similar_json_in_rank_order(spark, root):
    import json

    rows = jobs.top_k_similar(spark, root).where("vec_id = 0").orderBy("rank").collect()
    parsed = json.loads(rows[0].similar_json)
    assert [p["other_id"] for p in parsed] == [r.other_id for r in rows]


def test_classifier_close_to_converged_fit(spark, root):
    rows = jobs.train_classifier(spark, root).collect()
    assert len(rows) == 100 and all(len(r.prob) == 10 and abs(sum(r.prob) - 1) < 1e-9 for r in rows)
    assert all(r.predicted == int(np.argmax(r.prob)) for r in rows)
    data = jobs.valid_embeddings(spark, root, labelled=True).orderBy("vec_id").select("embedding", "label").toPandas()
    x = np.column_stack([np.stack(data.embedding.to_numpy()).astype(float), np.ones(len(data))])
    target = np.eye(10)[data.label.to_numpy()]
    weights, speed = np.zeros((65, 10)), np.zeros((65, 10))
    rate = 2 / np.linalg.norm(x[100:], 2) ** 2 * len(x[100:])
    for _ in range(4000):  # gradient steps with momentum on the same objective
        raw = x[100:] @ weights
        p = np.exp(raw - raw.max(axis=1, keepdims=True))
        p /= p.sum(axis=1, keepdims=True)
        speed = 0.9 * speed - 0.1 * rate * (x[100:].T @ (p - target[100:]) / len(p) + 5e-4 * weights)
        weights += speed
    converged = np.mean((x[:100] @ weights).argmax(axis=1) != data.label[:100])
    assert np.mean([r.predicted != r.label for r in rows]) <= converged + 0.05


@pytest.mark.parametrize("fan_in", [2, 3, 64])
def test_tall_r_in_levels(spark, fan_in):
    x = np.random.default_rng(2).normal(size=(90, 4))
    df = spark.createDataFrame([(r.tolist(),) for r in x], "v array<double>").repartition(9)
    r = matrix.tall_r(df, ["v"], 4, fan_in)
    assert np.allclose(r.T @ r, x.T @ x) and np.allclose(r, np.triu(r))


def _with_empty_partitions(spark):
    x = np.random.default_rng(3).normal(size=(40, 4))
    df = spark.createDataFrame([(i, r.tolist(), float(r.sum() + 1)) for i, r in enumerate(x)], "id int, v array<double>, y double")
    return x, df.repartitionById(7, (F.col("id") % 2 * 5).cast("int"))


def test_least_squares_with_empty_partitions(spark):
    _, df = _with_empty_partitions(spark)
    coef, rows = matrix.least_squares(df, "v", "y")
    assert rows == 40 and np.allclose(coef, 1)


@pytest.mark.parametrize("fan_in", [2, 64])
def test_tall_r_with_empty_partitions(spark, fan_in):
    x, df = _with_empty_partitions(spark)
    r = matrix.tall_r(df.select("v"), ["v"], 4, fan_in)
    assert np.allclose(r.T @ r, x.T @ x)
    assert np.array_equal(matrix.tall_r(df.where("id < 0").select("v"), ["v"], 4, fan_in), np.zeros((4, 4)))


def test_classification_metrics_small(spark):
    # made-up scores for the test
    df = spark.createDataFrame([([2.0, 1.0, 0.0], 0), ([0.0, 0.0, 3.0], 1)], "s array<double>, y int")
    r = vectors.classification_metrics(df, "s", "y").first()
    ce = [-(2 - np.log(np.exp(2) + np.exp(1) + 1)), -(0 - np.log(2 + np.exp(3)))]
    assert r.rows == 2 and abs(r.error_rate - 50.0) < 1e-12 and abs(r.cross_entropy - np.mean(ce)) < 1e-12
