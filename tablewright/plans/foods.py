"""Nested food records: flattening, deduplication, joins, medians and indicator columns."""

from __future__ import annotations

from pyspark.ml.feature import OneHotEncoder, StringIndexer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.strings import strip_ws
from ..operators.aggregate import grouped_quantiles, with_group_columns
from ..operators.reshape import flatten_array
from ..operators.sets import repeated_keys
from ..session import work_path
from ..sources.json_io import filled_paths, json_table
from ..sources.tables import read_table

# Tags with their own indicator column, in column order.
KNOWN_TAGS = ["raw", "cooked", "frozen", "canned", "dried", "low fat", "organic"]
NUTRIENT_KEYS = ["id", "value", "units", "nutrient", "nutgroup"]


def foods(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "foods")


def json_schema_report(spark: SparkSession, texts: DataFrame, column: str, out_dir: str | None = None) -> DataFrame:
    """Import JSON objects that come without a schema, and report the fields found and how often each is filled."""
    table = json_table(texts, column)
    if table.columns:
        out = out_dir or work_path(spark, "json_import")
        table.write.parquet(out)
        table = spark.read.parquet(out)
    return filled_paths(table)


def nutrient_rows(f: DataFrame) -> DataFrame:
    """One row per nutrient element with its food id; description -> nutrient, group -> nutgroup."""
    flat = flatten_array(f, ["id"], "nutrients")
    return flat.select("id", "value", "units", F.col("description").alias("nutrient"), F.col("group").alias("nutgroup"))


def dedup_nutrients(f: DataFrame) -> DataFrame:
    return nutrient_rows(f).dropDuplicates(NUTRIENT_KEYS)


def food_details(f: DataFrame) -> DataFrame:
    return f.select("id", F.col("description").alias("food"), "food_group", "manufacturer")


def nutrient_medians(nutrients: DataFrame, details: DataFrame) -> DataFrame:
    """Interpolated median and count of non-null values per (nutrient, food_group).

    The full outer join keeps foods without nutrients and nutrients without a food.
    """
    joined = nutrients.join(details, "id", "full")
    by = ["nutrient", "food_group"]
    counts = joined.groupBy(*by).agg(F.count("value").alias("values")).where(F.col("values") > 0)
    medians = grouped_quantiles(joined, by, "value", [0.5], "_q")
    return with_group_columns(counts, medians, by).select(*by, "values", F.get("_q", 0).alias("median"))


def richest_per_nutrient(nutrients: DataFrame, details: DataFrame, cut: int = 50) -> DataFrame:
    """Per (nutgroup, nutrient): the food with the greatest and with the least value, ties to the smallest id."""
    rows = nutrients.where(F.col("value").isNotNull()).join(details.select("id", "food"), "id", "left")
    best = F.max(F.struct(F.col("value"), (-F.col("id")).alias("_neg"), F.col("id"), F.col("food")))
    worst = F.min(F.struct(F.col("value"), F.col("id"), F.col("food")))
    agg = rows.groupBy("nutgroup", "nutrient").agg(best.alias("_hi"), worst.alias("_lo"))
    return agg.select(
        "nutgroup", "nutrient",
        F.col("_hi.value").alias("max_value"), F.col("_hi.id").alias("max_id"), F.substring("_hi.food", 1, cut).alias("max_food"),
        F.col("_lo.value").alias("min_value"), F.col("_lo.id").alias("min_id"), F.col("_lo.food").alias("min_food"),
    )


def nutrient_report_job(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Flatten, deduplicate and join food records; write the nutrient table and the
    richest-food table; return median nutrient value per food group."""
    out = out_dir or work_path(spark, "nutrient_report")
    f = foods(spark, root)
    dedup_nutrients(f).write.mode("overwrite").parquet(f"{out}/nutrients")
    nutrients = spark.read.parquet(f"{out}/nutrients")
    details = food_details(f)
    richest_per_nutrient(nutrients, details).write.mode("overwrite").parquet(f"{out}/richest")
    return nutrient_medians(nutrients, details)


def richest_food_per_nutrient(spark: SparkSession, root: str) -> DataFrame:
    f = foods(spark, root)
    return richest_per_nutrient(dedup_nutrients(f), food_details(f))


def duplicate_nutrients(spark: SparkSession, root: str) -> DataFrame:
    rep = repeated_keys(nutrient_rows(foods(spark, root)), NUTRIENT_KEYS)
    return rep.select("id", "nutrient", "nutgroup", "units", "value", "copies", "extra")


def flatten_portions(spark: SparkSession, root: str) -> DataFrame:
    flat = flatten_array(foods(spark, root), ["id", "food_group"], "portions", "position")
    return flat.select(
        "id", "food_group", "position", "amount", "unit", "grams",
        F.when(F.col("amount") != 0, F.col("grams") / F.col("amount")).alias("grams_per_unit"),
    )


def tag_column(tag: str) -> str:
    return "tag_" + tag.replace(" ", "_")


def tag_flags(df: DataFrame, tags_col: str, tags: list[str]) -> DataFrame:
    """0/1 column per known tag (exact match) and the count of other distinct tags."""
    t = F.coalesce(F.col(tags_col), F.array().cast("array<string>"))
    flags = [F.array_contains(t, tag).cast("int").alias(tag_column(tag)) for tag in tags]
    known = F.array(*[F.lit(x) for x in tags])
    other = F.size(F.array_except(F.array_compact(t), known)).cast("int").alias("other_tags")
    return df.select("id", *flags, other)


def food_tag_flags(spark: SparkSession, root: str) -> DataFrame:
    return tag_flags(foods(spark, root), "tags", KNOWN_TAGS)


def one_hot(df: DataFrame, key: str, col: str, name: str) -> DataFrame:
    """``key``, ``col`` and ``name``, a sparse vector with a 1 at the value's place and 0 elsewhere.

    Places follow the values in ascending order, and a null has the place after the last. A
    vector holds any number of values, unlike a column for each.
    """
    indexed = StringIndexer(inputCol=col, outputCol="_place", stringOrderType="alphabetAsc", handleInvalid="keep").fit(df).transform(df)
    encoder = OneHotEncoder(inputCols=["_place"], outputCols=[name], dropLast=False)
    return encoder.fit(indexed).transform(indexed).select(key, col, name)


def food_group_one_hot(spark: SparkSession, root: str) -> DataFrame:
    return one_hot(foods(spark, root), "id", "food_group", "group_flags")


def food_group_summary(spark: SparkSession, root: str) -> DataFrame:
    f = foods(spark, root)
    maker = F.col("manufacturer").isNotNull() & (strip_ws(F.col("manufacturer")) != "")
    n_nut = F.when(F.col("nutrients").isNull(), 0).otherwise(F.size("nutrients"))
    n_por = F.when(F.col("portions").isNull(), 0).otherwise(F.size("portions"))
    agg = f.groupBy("food_group").agg(
        F.count("*").alias("foods"), F.count_if(maker).alias("with_maker"),
        F.avg(n_nut).alias("mean_nutrients"), F.avg(n_por).alias("mean_portions"),
    )
    return agg.select("food_group", "foods", "with_maker", (F.col("with_maker") / F.col("foods")).alias("maker_share"),
                      "mean_nutrients", "mean_portions")


# Reference SQL (DuckDB dialect) for the food jobs.
_NUTRIENTS_CTE = """WITH n AS (SELECT id, u.value, u.units, u.description AS nutrient, u."group" AS nutgroup
                FROM foods, unnest(nutrients) AS t(u)),
dn AS (SELECT DISTINCT * FROM n)"""

NUTRIENT_MEDIANS_SQL = _NUTRIENTS_CTE + """
SELECT nutrient, food_group, count(value) AS values, median(value) AS median
FROM dn FULL JOIN (SELECT id, food_group FROM foods) f USING (id)
GROUP BY nutrient, food_group HAVING count(value) > 0"""

RICHEST_FOOD_PER_NUTRIENT_SQL = _NUTRIENTS_CTE + """,
j AS (SELECT dn.*, f.description AS food FROM dn LEFT JOIN foods f USING (id) WHERE value IS NOT NULL)
SELECT nutgroup, nutrient, max(value) AS max_value, arg_max(id, (value, -id)) AS max_id,
  left(arg_max(food, (value, -id)), 50) AS max_food, min(value) AS min_value, arg_min(id, (value, id)) AS min_id,
  arg_min(food, (value, id)) AS min_food
FROM j GROUP BY nutgroup, nutrient"""

DUPLICATE_NUTRIENTS_SQL = _NUTRIENTS_CTE + """
SELECT id, nutrient, nutgroup, units, value, count(*) AS copies, count(*) - 1 AS extra FROM n GROUP BY ALL HAVING count(*) > 1"""

FLATTEN_PORTIONS_SQL = """SELECT id, food_group, (i - 1)::INT AS position, portions[i].amount AS amount, portions[i].unit AS unit,
  portions[i].grams AS grams, CASE WHEN portions[i].amount <> 0 THEN portions[i].grams / portions[i].amount END AS grams_per_unit
FROM foods, range(1, len(portions) + 1) AS r(i)"""

FOOD_TAG_FLAGS_SQL = """SELECT id,
  list_contains(coalesce(tags, []), 'raw')::INT AS tag_raw, list_contains(coalesce(tags, []), 'cooked')::INT AS tag_cooked,
  list_contains(coalesce(tags, []), 'frozen')::INT AS tag_frozen, list_contains(coalesce(tags, []), 'canned')::INT AS tag_canned,
  list_contains(coalesce(tags, []), 'dried')::INT AS tag_dried, list_contains(coalesce(tags, []), 'low fat')::INT AS tag_low_fat,
  list_contains(coalesce(tags, []), 'organic')::INT AS tag_organic,
  len(list_distinct(list_filter(coalesce(tags, []), lambda t: t NOT IN ('raw', 'cooked', 'frozen', 'canned', 'dried', 'low fat', 'organic'))))::INT AS other_tags
FROM foods"""

FOOD_GROUP_SUMMARY_SQL = """SELECT food_group, count(*) AS foods,
  count(*) FILTER (WHERE manufacturer IS NOT NULL AND trim(manufacturer) <> '') AS with_maker,
  (count(*) FILTER (WHERE manufacturer IS NOT NULL AND trim(manufacturer) <> ''))::DOUBLE / count(*) AS maker_share,
  avg(coalesce(len(nutrients), 0)) AS mean_nutrients, avg(coalesce(len(portions), 0)) AS mean_portions
FROM foods GROUP BY food_group"""

READ_FOOD_JSON_SQL = "SELECT id, description, tags, manufacturer, food_group, portions, nutrients FROM foods"
