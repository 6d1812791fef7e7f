"""Shopping-cart jobs over the cart event log and the item catalogue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.strings import split_trim_tokens
from ..operators import carts as ops
from ..operators.aggregate import grouped_quantiles, with_group_columns
from ..operators.matrix import matrix_multiply
from ..operators.similar_sets import most_similar_sets
from ..operators.versions import version_changes
from ..session import work_path
from ..sources.tables import read_table, snapshot, table_path


def events(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "cart_events")


def items(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "catalog_items")


def current_lines(spark: SparkSession, root: str) -> DataFrame:
    return ops.cart_lines(events(spark, root), items(spark, root))


def cart_state_job(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Fold the event log into current lines and overwrite the cart table; return the table."""
    out = out_dir or work_path(spark, "cart")
    current_lines(spark, root).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def cart_listing(spark: SparkSession, root: str) -> DataFrame:
    lines = ops.number_lines(current_lines(spark, root))
    return lines.select("user_id", "position", "item_id", "item_title", "item_price", "item_image", "num")


def cart_totals(spark: SparkSession, root: str) -> DataFrame:
    lines = current_lines(spark, root)
    agg = lines.groupBy("user_id").agg(
        F.count("*").alias("lines"),
        F.sum("num").cast("bigint").alias("quantity"),
        F.sum(F.col("item_price") * F.col("num")).cast("bigint").alias("total_cents"),
    )
    total = (F.col("total_cents").cast("decimal(20,0)") / F.lit(100)).cast("decimal(20,2)")
    return agg.withColumn("total", total).withColumn("total_text", F.format_number("total", 2))


def cart_json_export(spark: SparkSession, root: str) -> DataFrame:
    carts = ops.cart_json(current_lines(spark, root))
    parsed = ops.parse_cart_json(F.col("cart_json"))
    return carts.select(
        "user_id", "cart_json",
        F.size(parsed).cast("int").alias("parsed_lines"),
        F.aggregate(parsed, F.lit(0).cast("bigint"), lambda acc, x: acc + F.coalesce(x["num"], F.lit(0)).cast("bigint")).alias("quantity"),
    )


def distinct_events(spark: SparkSession, root: str) -> DataFrame:
    """One row per event id; redelivered copies are identical rows, removed by a whole-row distinct."""
    return events(spark, root).dropDuplicates()


def drop_duplicate_events(spark: SparkSession, root: str) -> DataFrame:
    return distinct_events(spark, root)


def repeated_events(spark: SparkSession, root: str) -> DataFrame:
    from ..operators.sets import repeated_keys

    return repeated_keys(events(spark, root), ["event_id"])


def latest_action_per_line(spark: SparkSession, root: str) -> DataFrame:
    from ..operators.sets import latest_per_key

    ev = distinct_events(spark, root)
    latest = latest_per_key(ev, ["user_id", "item_id"], ["event_ts", "event_id"], ["event_id", "action", "num", "event_ts"])
    return latest.select("user_id", "item_id", "event_id", "action", "num", "event_ts", F.col("_rows").alias("events"))


def user_item_lists(spark: SparkSession, root: str) -> DataFrame:
    """Sorted distinct items per user; the set is built map-side before the shuffle."""
    agg = events(spark, root).groupBy("user_id").agg(F.array_sort(F.collect_set("item_id")).alias("items"))
    return agg.withColumn("n_items", F.size("items").cast("int"))


def item_first_image(spark: SparkSession, root: str) -> DataFrame:
    tokens = split_trim_tokens(F.col("image"), ",")
    it = items(spark, root).withColumn("_t", tokens)
    return it.select("id", F.get("_t", 0).alias("first_image"), F.size("_t").cast("int").alias("image_count"),
                     F.array_join("_t", ",").alias("images"))


def item_catalog_report(spark: SparkSession, root: str) -> DataFrame:
    it = items(spark, root)
    on = F.col("status") == 1
    price = F.when(on, F.col("price"))
    report = it.groupBy("cid").agg(
        F.count_if(on).alias("on_sale"),
        F.count_if(F.col("status") == 2).alias("off_shelf"),
        F.count_if(F.col("status") == 3).alias("deleted"),
        F.min(price).alias("min_price"),
        F.max(price).alias("max_price"),
    )
    medians = grouped_quantiles(it.where(on), ["cid"], "price", [0.5], "_q")
    return with_group_columns(report, medians, ["cid"]).withColumn("median_price", F.get("_q", 0)).drop("_q")


def user_word_interest(spark: SparkSession, root: str) -> DataFrame:
    """How much each user cares for each title word: adds per item times the word's count in its title.

    Both factors are sparse matrices joined on the item. Events are made distinct first.
    """
    adds = read_table(spark, root, "cart_events").where(F.col("action") == "add").select("user_id", "item_id", "event_id").distinct()
    adds = adds.groupBy(F.col("user_id").alias("i"), F.col("item_id").alias("j")).agg(F.count("*").alias("value"))
    words = items(spark, root).select(F.col("id").alias("i"), F.explode(F.split("title", " ")).alias("j")).where(F.col("j") != "")
    product = matrix_multiply(adds, words.groupBy("i", "j").agg(F.count("*").alias("value")))
    return product.select(F.col("i").alias("user_id"), F.col("j").alias("word"), "value")


def carted_together_job(spark: SparkSession, root: str, k: int = 10, out_dir: str | None = None) -> DataFrame:
    """For each catalogue item, the ``k`` items most often put into a cart by the same users.

    Similarity is the share of users who carted both among those who carted either. The lists are
    also written with one JSON array per item, best first; the rows come from that table.
    """
    known = items(spark, root).select(F.col("id").alias("set"))
    carted = events(spark, root).where(F.col("action") == "add").select(F.col("item_id").alias("set"), F.col("user_id").alias("member"))
    best = most_similar_sets(carted.join(known, "set", "left_semi"), k)
    pairs = best.select(F.col("set").alias("item_id"), F.col("rank").cast("int"), F.col("other").alias("other_id"), F.col("shared").alias("users"), "similarity")
    out = out_dir or work_path(spark, "carted_together")
    entry = F.struct("rank", "other_id", "users", "similarity")
    lists = pairs.groupBy("item_id").agg(F.array_sort(F.collect_list(entry)).alias("others"))
    lists.withColumn("others_json", F.to_json(F.transform("others", lambda e: e.dropFields("rank")))).write.parquet(out)
    return spark.read.parquet(out).select("item_id", F.inline("others"))


def price_update_job(spark: SparkSession, catalogue: DataFrame, changes: DataFrame, out_dir: str | None = None) -> DataFrame:
    """Apply price changes (id, change_no, price) to the catalogue and write it anew.

    The change with the greatest number counts for each id. An id that the catalogue lacks
    becomes a row with that price alone. ``changed`` marks ids with a change.
    """
    last = changes.groupBy("id").agg(F.max_by("price", "change_no").alias("_price"), F.lit(True).alias("_changed"))
    joined = catalogue.select("id", "title", "price", "cid", "status").join(last, "id", "full")
    changed = F.coalesce("_changed", F.lit(False))
    updated = joined.select("id", "title", F.when(changed, F.col("_price")).otherwise(F.col("price")).alias("price"), "cid", "status", changed.alias("changed"))
    path = out_dir or work_path(spark, "catalogue")
    updated.write.parquet(path)
    return spark.read.schema(updated.schema).parquet(path)


def catalog_diff_job(spark: SparkSession, old: DataFrame, new: DataFrame, out_dir: str | None = None) -> DataFrame:
    """Save two versions of the catalogue as tables and list added, removed and changed items by id."""
    out = out_dir or work_path(spark, "catalogue_versions")
    return version_changes(snapshot(old, table_path(out, "catalogue_old")), snapshot(new, table_path(out, "catalogue_new")), "id")


def open_carts_by_day_job(spark: SparkSession, root: str) -> DataFrame:
    """Open carts, their lines and their worth at the end of every day, from the first event's day to the last's.

    Each day's changes are summed by line, user and day in turn, and running totals give the figures. A line
    that stays open for months is thus one change, not a row for each day.
    """
    ev = distinct_events(spark, root)
    prices = items(spark, root).select(F.col("id").alias("item_id"), "price")
    changes = ops.daily_line_changes(ev).join(prices, "item_id")
    by_user = changes.groupBy("user_id", "day").agg(F.sum("lines").alias("lines"), F.sum(F.col("price") * F.col("num")).alias("cents"))
    history = Window.partitionBy("user_id").orderBy("day")
    left = F.sum("lines").over(history.rowsBetween(Window.unboundedPreceding, 0))
    carts = by_user.withColumn("_left", left).withColumn("carts", (F.col("_left") > 0).cast("int") - (F.col("_left") > F.col("lines")).cast("int"))
    by_day = carts.groupBy("day").agg(*[F.sum(c).alias(c) for c in ("carts", "lines", "cents")])
    span = events(spark, root).agg(F.to_date(F.min("event_ts")).alias("first"), F.to_date(F.max("event_ts")).alias("last"))
    days = span.select(F.explode(F.sequence("first", "last")).alias("day"))
    until = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)  # one row for each calendar day
    total = {c: F.coalesce(F.sum(c).over(until), F.lit(0)).cast("bigint") for c in ("carts", "lines", "cents")}
    return days.join(by_day, "day", "left").select("day", total["carts"].alias("carts"), total["lines"].alias("lines"), total["cents"].alias("total_cents"))


def unknown_cart_items(spark: SparkSession, root: str) -> DataFrame:
    ev = distinct_events(spark, root)
    missing = ev.join(items(spark, root).select(F.col("id").alias("item_id")), "item_id", "left_anti")
    return missing.groupBy("item_id").agg(
        F.count("*").alias("events"),
        F.countDistinct("user_id").alias("users"),
        F.min("event_ts").alias("first_ts"),
        F.max("event_ts").alias("last_ts"),
    )


# Reference SQL (DuckDB dialect) for the cart jobs.
_LINES_CTE = """WITH ev AS (SELECT DISTINCT ON (event_id) * FROM cart_events WHERE action IN ('add', 'set', 'delete')),
k AS (SELECT *, max(CASE WHEN action = 'delete' THEN (event_ts, event_id) END) OVER (PARTITION BY user_id, item_id) AS last_del
      FROM ev),
a AS (SELECT *, min(CASE WHEN action = 'add' THEN (event_ts, event_id) END) OVER (PARTITION BY user_id, item_id) AS first_add
      FROM k WHERE last_del IS NULL OR (event_ts, event_id) > last_del),
l AS (SELECT *, max(CASE WHEN action = 'set' AND num IS NOT NULL THEN (event_ts, event_id, num) END)
        OVER (PARTITION BY user_id, item_id) AS last_set
      FROM a WHERE first_add IS NOT NULL AND (event_ts, event_id) >= first_add),
f AS (SELECT user_id, item_id,
        (coalesce(any_value(last_set)[3], 0) + count(*) FILTER (WHERE action = 'add' AND (last_set IS NULL
           OR (event_ts, event_id) > (last_set[1], last_set[2]))))::INT AS num,
        min(first_add)[1] AS created, max(event_ts) AS updated
      FROM l GROUP BY user_id, item_id),
img AS (SELECT id, list_filter(list_transform(string_split(image, ','), lambda t: trim(t)), lambda t: t <> '')[1] AS first_image
        FROM catalog_items),
lines AS (SELECT f.user_id, f.item_id, c.title AS item_title, c.price AS item_price, img.first_image AS item_image,
            f.num, f.created, f.updated
          FROM f JOIN catalog_items c ON c.id = f.item_id JOIN img ON img.id = f.item_id)"""

CART_STATE_SQL = _LINES_CTE + "\nSELECT * FROM lines"

CART_LISTING_SQL = _LINES_CTE + """
SELECT user_id, (row_number() OVER (PARTITION BY user_id ORDER BY created DESC, item_id))::INT AS position,
  item_id, item_title, item_price, item_image, num FROM lines"""

CART_TOTALS_SQL = _LINES_CTE + """
SELECT user_id, count(*) AS lines, sum(num)::BIGINT AS quantity, sum(item_price * num)::BIGINT AS total_cents,
  (sum(item_price * num)::DECIMAL(20, 0) / 100)::DECIMAL(20, 2) AS total,
  CASE WHEN sum(item_price * num) < 0 THEN '-' ELSE '' END
    || format('{:,}', abs(sum(item_price * num)) // 100) || '.' || lpad((abs(sum(item_price * num)) % 100)::VARCHAR, 2, '0') AS total_text
FROM lines GROUP BY user_id"""

DROP_DUPLICATE_EVENTS_SQL = "SELECT DISTINCT * FROM cart_events"

REPEATED_EVENTS_SQL = """SELECT event_id, count(*) AS copies, count(*) - 1 AS extra FROM cart_events GROUP BY event_id HAVING count(*) > 1"""

LATEST_ACTION_PER_LINE_SQL = """WITH ev AS (SELECT DISTINCT * FROM cart_events)
SELECT user_id, item_id, arg_max(event_id, (event_ts, event_id)) AS event_id, arg_max(action, (event_ts, event_id)) AS action,
  arg_max_null(num, (event_ts, event_id)) AS num, max(event_ts) AS event_ts, count(*) AS events
FROM ev GROUP BY user_id, item_id"""

USER_ITEM_LISTS_SQL = """SELECT user_id, list_sort(list(DISTINCT item_id)) AS items, count(DISTINCT item_id)::INT AS n_items
FROM cart_events GROUP BY user_id"""

UNKNOWN_CART_ITEMS_SQL = """SELECT item_id, count(DISTINCT event_id) AS events, count(DISTINCT user_id) AS users,
  min(event_ts) AS first_ts, max(event_ts) AS last_ts
FROM cart_events WHERE item_id NOT IN (SELECT id FROM catalog_items) GROUP BY item_id"""

ITEM_FIRST_IMAGE_SQL = """WITH t AS (SELECT id, coalesce(list_filter(list_transform(string_split(image, ','), lambda x: trim(x)), lambda x: x <> ''), []) AS t
           FROM catalog_items)
SELECT id, t[1] AS first_image, len(t)::INT AS image_count, array_to_string(t, ',') AS images FROM t"""

ITEM_CATALOG_REPORT_SQL = """SELECT cid, count(*) FILTER (WHERE status = 1) AS on_sale, count(*) FILTER (WHERE status = 2) AS off_shelf,
  count(*) FILTER (WHERE status = 3) AS deleted, min(price) FILTER (WHERE status = 1) AS min_price,
  max(price) FILTER (WHERE status = 1) AS max_price, (quantile_cont(price, 0.5) FILTER (WHERE status = 1))::DOUBLE AS median_price
FROM catalog_items GROUP BY cid"""

USER_WORD_INTEREST_SQL = """WITH a AS (SELECT user_id, item_id, count(DISTINCT event_id) AS v FROM cart_events WHERE action = 'add' GROUP BY ALL),
w AS (SELECT id, unnest(string_split(title, ' ')) AS word FROM catalog_items), b AS (SELECT id, word, count(*) AS v FROM w WHERE word <> '' GROUP BY ALL)
SELECT user_id, word, sum(a.v * b.v)::BIGINT AS value FROM a JOIN b ON a.item_id = b.id GROUP BY ALL"""

OPEN_CARTS_BY_DAY_SQL = """WITH d AS (SELECT unnest(generate_series(min(event_ts)::DATE, max(event_ts)::DATE, INTERVAL 1 DAY))::DATE AS day FROM cart_events),
e AS (SELECT DISTINCT day, event_id, user_id, item_id, action, num, event_ts FROM d JOIN cart_events ON event_ts < day + INTERVAL 1 DAY
  WHERE action IN ('add', 'set', 'delete')),
k AS (SELECT *, max(CASE WHEN action = 'delete' THEN (event_ts, event_id) END) OVER w AS last_del FROM e WINDOW w AS (PARTITION BY day, user_id, item_id)),
a AS (SELECT *, min(CASE WHEN action = 'add' THEN (event_ts, event_id) END) OVER w AS first_add FROM k
  WHERE last_del IS NULL OR (event_ts, event_id) > last_del WINDOW w AS (PARTITION BY day, user_id, item_id)),
s AS (SELECT *, max(CASE WHEN action = 'set' AND num IS NOT NULL THEN (event_ts, event_id, num) END) OVER w AS last_set FROM a
  WHERE (event_ts, event_id) >= first_add WINDOW w AS (PARTITION BY day, user_id, item_id)),
f AS (SELECT day, user_id, item_id, coalesce(any_value(last_set)[3], 0)
    + count(*) FILTER (action = 'add' AND (last_set IS NULL OR (event_ts, event_id) > (last_set[1], last_set[2]))) AS num FROM s GROUP BY ALL),
t AS (SELECT day, count(DISTINCT user_id) AS carts, count(*) AS lines, sum(price * num) AS cents FROM f JOIN catalog_items ON id = item_id GROUP BY day)
SELECT day, coalesce(carts, 0) AS carts, coalesce(lines, 0) AS lines, coalesce(cents, 0)::BIGINT AS total_cents FROM d LEFT JOIN t USING (day)"""

CARTED_TOGETHER_SQL = """WITH c AS (SELECT DISTINCT item_id, user_id FROM cart_events WHERE action = 'add' AND item_id IN (SELECT id FROM catalog_items)),
n AS (SELECT item_id, count(*) AS n FROM c GROUP BY item_id),
p AS (SELECT a.item_id, b.item_id AS other_id, count(*) AS users FROM c a JOIN c b ON a.user_id = b.user_id AND a.item_id <> b.item_id GROUP BY ALL),
s AS (SELECT p.*, users / (x.n + y.n - users) AS similarity FROM p JOIN n x ON x.item_id = p.item_id JOIN n y ON y.item_id = other_id)
SELECT item_id, (row_number() OVER (PARTITION BY item_id ORDER BY similarity DESC, other_id))::INT AS rank, other_id, users, similarity
FROM s QUALIFY rank <= 10"""
