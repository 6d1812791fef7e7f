"""Embedding-table jobs: cross products, regression, QR, holdout batches, a classifier and similarity lists."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import matrix, vectors
from ..operators.positions import global_positions
from ..session import work_path
from ..sources.tables import read_table

DIM, CLASSES = 64, 10


def embeddings(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "embeddings")


def valid_embeddings(spark: SparkSession, root: str, labelled: bool = False) -> DataFrame:
    return matrix.valid_vectors(embeddings(spark, root), "embedding", DIM, "label" if labelled else None, CLASSES)


def gram_matrix(spark: SparkSession, root: str) -> DataFrame:
    x, cols = matrix.design(valid_embeddings(spark, root), "embedding")
    return matrix.cross_product(x, cols, DIM)


def vector_position_sums(spark: SparkSession, root: str) -> DataFrame:
    """The sum over all vectors at each position."""
    cells = valid_embeddings(spark, root).select(F.posexplode("embedding").alias("position", "value"))
    return cells.groupBy("position").agg(F.sum(F.col("value").cast("double")).alias("total"))


def vector_row_stats(spark: SparkSession, root: str) -> DataFrame:
    """Each vector's mean, its values sorted and reversed, and their running product."""
    v = F.col("v")
    products = F.aggregate(v, F.array().cast("array<double>"), lambda done, x: F.concat(done, F.array(x * F.coalesce(F.try_element_at(done, F.lit(-1)), F.lit(1.0)))))
    return valid_embeddings(spark, root).select("vec_id", F.col("embedding").cast("array<double>").alias("v")).select(
        "vec_id", (F.aggregate(v, F.lit(0.0), lambda total, x: total + x) / F.size(v)).alias("mean"),
        F.array_sort(v).alias("sorted"), products.alias("running_product"), F.reverse(v).alias("reversed"),
    )


def _matrix_rows(spark: SparkSession, m: np.ndarray, upper: bool) -> DataFrame:
    n = m.shape[0]
    rows = [(i, j, float(m[i, j])) for i in range(n) for j in range(n) if not upper or i <= j]
    return spark.createDataFrame(rows, "i int, j int, value double")


def tall_qr(spark: SparkSession, root: str) -> DataFrame:
    """Upper-triangular R with non-negative diagonal such that R^T R = X^T X."""
    x, cols = matrix.design(valid_embeddings(spark, root), "embedding")
    return _matrix_rows(spark, matrix.tall_r(x, cols, DIM), upper=True)


def least_squares_fit(spark: SparkSession, root: str) -> DataFrame:
    """Least-norm OLS of the label on the vector with an intercept; term -1 is the intercept."""
    coef, rows = matrix.least_squares(valid_embeddings(spark, root, labelled=True), "embedding", "label", intercept=True)
    data = [(i - 1, float(c), rows) for i, c in enumerate(coef)]
    return spark.createDataFrame(data, "term int, coef double, rows bigint")


def holdout_split(df: DataFrame, key: str, n: int = 100, batch: int = 64) -> DataFrame:
    """First ``n`` rows by ``key`` are validation; the rest are training, cut into numbered batches."""
    numbered = global_positions(df, [F.col(key)], "_n")
    train = F.col("_n") >= n
    return numbered.withColumn("split", F.when(train, "train").otherwise("validation")).withColumn(
        "batch", F.when(train, F.floor((F.col("_n") - n) / batch)).cast("bigint")
    ).drop("_n")


def holdout_batches(spark: SparkSession, root: str, n: int = 100, batch: int = 64) -> DataFrame:
    split = holdout_split(valid_embeddings(spark, root, labelled=True), "vec_id", n, batch)
    return split.select("vec_id", "label", "split", "batch")


def train_classifier(spark: SparkSession, root: str, n: int = 100, reg: float = 5e-4, out_dir: str | None = None) -> DataFrame:
    """Multinomial logistic regression (L2) fitted on the training split, scored on the validation split.

    The fitted model and the validation error rate are saved under ``out_dir``.
    """
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.functions import array_to_vector, vector_to_array

    out = out_dir or work_path(spark, "classifier")
    split = holdout_split(valid_embeddings(spark, root, labelled=True), "vec_id", n).withColumn(
        "features", array_to_vector(F.col("embedding").cast("array<double>"))
    )
    train = split.where(F.col("split") == "train")
    valid = split.where(F.col("split") == "validation")
    model = LogisticRegression(
        family="multinomial", regParam=reg, elasticNetParam=0.0, standardization=False,
        maxIter=500, tol=1e-9, labelCol="label", featuresCol="features",
    ).fit(train)
    model.write().overwrite().save(f"{out}/model")
    scored = model.transform(valid).select(
        "vec_id", F.col("label").cast("int"), vector_to_array("probability").alias("prob")
    ).withColumn("prob", F.concat("prob", F.array_repeat(F.lit(0.0), CLASSES - F.size("prob")))  # labels above the highest one trained on
    ).withColumn("predicted", vectors.argmax(F.col("prob")))
    scored.write.mode("overwrite").parquet(f"{out}/validation")
    result = spark.read.parquet(f"{out}/validation")
    result.agg(
        (F.lit(100.0) - F.lit(100.0) * F.avg((F.col("predicted") == F.col("label")).cast("double"))).alias("error_rate"),
        F.count("*").alias("rows"),
    ).write.mode("overwrite").parquet(f"{out}/metrics")
    return result.select("vec_id", "label", "predicted", "prob")


def top_k_similar(spark: SparkSession, root: str, k: int = 10, block_size: int = 32_768) -> DataFrame:
    """Each vector's ``k`` most similar same-label vectors (rounded dot product), also as a JSON array."""
    v = valid_embeddings(spark, root, labelled=True)
    pairs = vectors.top_k_similar(v, "vec_id", "label", "embedding", k, block_size)
    return vectors.with_similar_json(pairs, "vec_id").select("vec_id", "rank", "other_id", "similarity", "similar_json")


# Reference SQL (DuckDB dialect).
_VALID_CTE = """WITH e AS (SELECT vec_id, embedding::DOUBLE[] AS v FROM embeddings
  WHERE len(embedding) = 64 AND len(list_filter(embedding, lambda x: x IS NULL)) = 0)"""

VECTOR_POSITION_SUMS_SQL = _VALID_CTE + """
SELECT position::INT AS position, sum(v[position + 1]) AS total FROM e, range(64) r(position) GROUP BY 1"""

VECTOR_ROW_STATS_SQL = _VALID_CTE + """
SELECT vec_id, list_avg(v) AS mean, list_sort(v) AS sorted, list_transform(range(1, 65), lambda i: list_product(v[1:i])) AS running_product,
  list_reverse(v) AS reversed FROM e"""
