"""What changed between two versions of a table: by row and value, or by column as a whole."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType


def version_changes(old: DataFrame, new: DataFrame, key: str) -> DataFrame:
    """Rows (key, column_name, change, old_value, new_value) for all that differs between two versions.

    A key that only one version has gives one row, ``added`` or ``removed``, for the key column; a key
    of both gives a ``changed`` row for each differing value. Nulls equal each other. Where a key
    repeats within a version, its greatest row counts. Both versions meet in a single grouping, so
    neither needs a join.
    """
    values = [c for c in old.columns if c != key]
    row = F.struct(*[F.col(f"`{c}`") for c in values])
    tagged = old.select(key, row.alias("_old")).unionByName(new.select(key, row.alias("_new")), allowMissingColumns=True)
    both = tagged.groupBy(key).agg(F.max("_old").alias("_old"), F.max("_new").alias("_new"))

    def entry(name: str, change: str, before: Column, after: Column) -> Column:
        return F.struct(F.lit(name).alias("column_name"), F.lit(change).alias("change"),
                        before.cast("string").alias("old_value"), after.cast("string").alias("new_value"))

    sides = [(c, F.col("_old").getField(c), F.col("_new").getField(c)) for c in values]
    changed = F.array_compact(F.array(*[F.when(~a.eqNullSafe(b), entry(c, "changed", a, b)) for c, a, b in sides]))
    found = (F.when(F.col("_old").isNull(), F.array(entry(key, "added", F.lit(None), F.col(key))))
             .when(F.col("_new").isNull(), F.array(entry(key, "removed", F.col(key), F.lit(None))))
             .otherwise(changed))
    return both.select(key, F.inline(found))


def column_drift(rows: DataFrame, is_new: str) -> DataFrame:
    """One row per other column of ``rows``, comparing rows where the boolean column ``is_new`` holds with the others.

    Shares of nulls for every column, means for number columns, and for text columns the share of
    new values that no old row has. Values are counted by task before they are shuffled. Shares
    and means over no rows are null.
    """
    kinds = {f.name: f.dataType for f in rows.schema.fields if f.name != is_new}
    periods = {"old": ~F.col(is_new), "new": F.col(is_new)}
    totals = [F.count_if(period).alias(f"_{p}_rows") for p, period in periods.items()]
    measured, columns = [], []
    for i, (name, kind) in enumerate(kinds.items()):
        value, entry = F.col(f"`{name}`"), [F.lit(name).alias("column_name")]
        for p, period in periods.items():
            measured.append(F.count_if(period & value.isNull()).alias(f"_{p}_nulls_{i}"))
            entry.append(F.try_divide(F.col(f"_{p}_nulls_{i}"), F.col(f"_{p}_rows")).alias(f"{p}_nulls"))
        for p, period in periods.items():
            mean = F.lit(None).cast("double")
            if isinstance(kind, NumericType):
                measured.append(F.avg(F.when(period, value.cast("double"))).alias(f"_{p}_mean_{i}"))
                mean = F.col(f"_{p}_mean_{i}")
            entry.append(mean.alias(f"{p}_mean"))
        columns.append(F.struct(*entry))
    shares = rows.agg(*totals, *measured).select(F.inline(F.array(*columns)))

    texts = [F.struct(F.lit(c).alias("column_name"), F.col(f"`{c}`").alias("_text")) for c, kind in kinds.items() if isinstance(kind, StringType)]
    if not texts:
        return shares.withColumn("unseen", F.lit(None).cast("double"))
    values = rows.select(is_new, F.inline(F.array(*texts))).where(F.col("_text").isNotNull())
    counted = values.groupBy("column_name", "_text").agg(F.count_if(is_new).alias("_n"), F.bool_or(~F.col(is_new)).alias("_known"))
    unseen = counted.groupBy("column_name").agg(F.try_divide(F.sum(F.when(F.col("_known"), 0).otherwise(F.col("_n"))), F.sum("_n")).alias("unseen"))
    return shares.join(unseen, "column_name", "left")
