"""Folding cart events (add, set, delete) into current cart lines.

Rules, per (owner, item), events applied in (event time, event id) order and
each event id once: ``add`` creates a line with quantity 1 (known items only)
or adds 1; ``set`` replaces the quantity of an existing line (a null quantity
keeps it) and does nothing without a line; ``delete`` removes the line; any
other action is ignored. A later add after a delete starts a new line.

Within a stretch of events the fold needs no iteration: the line is what
follows the last delete, starting at the first add after it; its quantity is
the last non-null set after that add plus the adds after that set (or the
number of adds when there is no such set). Stretches (time slices) compose in
order, and so do their summaries: seconds merge into hours and hours fold into
the line, which keeps a busy line from landing whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.dates import wall_clock_seconds
from ..functions.strings import split_trim_tokens

ACTIONS = ["add", "set", "delete"]
SLICE_SECONDS = {"second": 1, "minute": 60, "hour": 3600, "day": 86_400, "week": 604_800}


def item_details(items: DataFrame) -> DataFrame:
    """Item id, title, price and first usable image (first comma token non-empty after trimming)."""
    tokens = split_trim_tokens(F.col("image"), ",")
    return items.select(
        F.col("id").alias("item_id"),
        F.col("title").alias("item_title"),
        F.col("price").alias("item_price"),
        F.get(tokens, 0).alias("item_image"),
    )


def _slice_summaries(events: DataFrame, keys: list[str]) -> DataFrame:
    """Per (line, slice): the slice's effect as a state transformation.

    ``none_*`` is the line after the slice when it starts without a line (or after
    the slice's last delete, which makes the input irrelevant); ``some_*`` is how
    the slice changes an existing line when it holds no delete: the quantity is
    replaced (``some_has_set``) or increased by ``some_k``, and ``updated`` moves
    to the last add or set.
    """
    w = Window.partitionBy(*keys)
    k = F.struct(F.col("event_ts").alias("ts"), F.col("event_id").alias("id"))
    is_add, is_set = F.col("action") == "add", (F.col("action") == "set") & F.col("num").isNotNull()
    ev = events.withColumn("_k", k).withColumn("_last_del", F.max(F.when(F.col("action") == "delete", F.col("_k"))).over(w))
    ev = ev.withColumn("_after", F.col("_last_del").isNull() | (F.col("_k") > F.col("_last_del")))
    ev = ev.withColumn("_first_add", F.min(F.when(F.col("_after") & is_add, F.col("_k"))).over(w))
    ev = ev.withColumn("_live", F.col("_after") & F.col("_first_add").isNotNull() & (F.col("_k") >= F.col("_first_add")))
    set_struct = F.struct(F.col("_k").alias("k"), F.col("num").alias("num"))
    ev = ev.withColumn("_live_set", F.max(F.when(F.col("_live") & is_set, set_struct)).over(w))
    ev = ev.withColumn("_any_set", F.max(F.when(is_set, set_struct)).over(w))
    live_adds = F.col("_live") & is_add & (F.col("_live_set").isNull() | (F.col("_k") > F.col("_live_set.k")))
    all_adds = is_add & (F.col("_any_set").isNull() | (F.col("_k") > F.col("_any_set.k")))
    return ev.groupBy(*keys).agg(
        F.bool_or(F.col("action") == "delete").alias("has_delete"),
        F.bool_or("_live").alias("none_present"),
        (F.coalesce(F.first("_live_set.num"), F.lit(0)) + F.count(F.when(live_adds, 1))).cast("int").alias("none_num"),
        F.min(F.when(F.col("_live"), F.col("_k"))).getField("ts").alias("none_created"),
        F.max(F.when(F.col("_live"), F.col("_k"))).getField("ts").alias("none_updated"),
        F.first("_any_set").isNotNull().alias("some_has_set"),
        (F.coalesce(F.first("_any_set.num"), F.lit(0)) + F.count(F.when(all_adds, 1))).cast("int").alias("some_k"),
        F.max(F.when(F.col("action").isin("add", "set"), F.col("_k"))).getField("ts").alias("some_updated"),
    )


_FIELDS = ["has_delete", "none_present", "none_num", "none_created", "none_updated", "some_has_set", "some_k", "some_updated"]

# Merge ordered slice summaries into the summary of their span (earlier ``a``, later ``s``).
_MERGE_SQL = """aggregate(_segs,
  named_struct('has_delete', false, 'none_present', false, 'none_num', cast(null as int),
               'none_created', cast(null as timestamp_ntz), 'none_updated', cast(null as timestamp_ntz),
               'some_has_set', false, 'some_k', 0, 'some_updated', cast(null as timestamp_ntz)),
  (a, s) -> named_struct(
    'has_delete', a.has_delete OR s.has_delete,
    'none_present', IF(s.has_delete OR NOT a.none_present, s.none_present, true),
    'none_num', IF(s.has_delete OR NOT a.none_present, s.none_num, IF(s.some_has_set, s.some_k, a.none_num + s.some_k)),
    'none_created', IF(s.has_delete OR NOT a.none_present, s.none_created, a.none_created),
    'none_updated', IF(s.has_delete OR NOT a.none_present, s.none_updated, coalesce(s.some_updated, a.none_updated)),
    'some_has_set', a.some_has_set OR s.some_has_set,
    'some_k', IF(s.some_has_set, s.some_k, a.some_k + s.some_k),
    'some_updated', coalesce(s.some_updated, a.some_updated)))"""

# Apply a line's ordered slice summaries to an absent line; the result is the current line.
_COMPOSE_SQL = """aggregate(_segs,
  named_struct('present', false, 'num', cast(null as int), 'created', cast(null as timestamp_ntz), 'updated', cast(null as timestamp_ntz)),
  (acc, s) -> CASE WHEN s.has_delete OR NOT acc.present
    THEN named_struct('present', s.none_present, 'num', s.none_num, 'created', s.none_created, 'updated', s.none_updated)
    ELSE named_struct('present', true, 'num', IF(s.some_has_set, s.some_k, acc.num + s.some_k),
                      'created', acc.created, 'updated', coalesce(s.some_updated, acc.updated)) END)"""


def _slice_start(seconds: Column, unit: str) -> Column:
    return seconds - F.pmod(seconds, F.lit(SLICE_SECONDS[unit]))


def _effects(events: DataFrame, keys: list[str], units: list[str]) -> DataFrame:
    """What the events of each slice of the coarsest unit do to a line, merged from the finest unit upwards."""
    ev = events.where(F.col("action").isin(ACTIONS)).withColumn("_slice", _slice_start(wall_clock_seconds(F.col("event_ts")), units[0]))
    seg = _slice_summaries(ev, [*keys, "_slice"])
    for unit in units[1:]:
        seg = (seg.withColumn("_parent", _slice_start(F.col("_slice"), unit))
               .groupBy(*keys, "_parent")
               .agg(F.array_sort(F.collect_list(F.struct("_slice", *_FIELDS))).alias("_segs"))
               .select(*keys, F.col("_parent").alias("_slice"), F.expr(_MERGE_SQL).alias("_m"))
               .select(*keys, "_slice", *[F.col("_m." + f).alias(f) for f in _FIELDS]))
    return seg


def fold_cart_lines(events: DataFrame, owner: str = "user_id", item: str = "item_id",
                    slice_units: tuple[str, ...] = ("second", "hour")) -> DataFrame:
    """Current lines (owner, item, num, created, updated) from deduplicated events.

    Each line's history is cut into slices of the finest unit in ``slice_units``
    and each slice is summarised with windows over (owner, item, slice). Every
    coarser unit then merges the ordered summaries of its slices, and the line
    applies its coarsest summaries in order with ``aggregate``. A line with a
    huge history is thereby spread over many tasks: only the events of one line
    in one finest slice meet in a task, and each later step gathers one summary
    per child slice. Slices are numbers cut from the events' own clock, so the
    session's time zone never moves one before another.
    """
    units = list(slice_units)
    if not units:
        raise ValueError("slice_units must name at least one unit")
    per_line = _effects(events, [owner, item], units).groupBy(owner, item).agg(F.array_sort(F.collect_list(F.struct("_slice", *_FIELDS))).alias("_segs"))
    folded = per_line.select(owner, item, F.expr(_COMPOSE_SQL).alias("_s")).where("_s.present")
    return folded.select(owner, item, F.col("_s.num").alias("num"), F.col("_s.created").alias("created"), F.col("_s.updated").alias("updated"))


# A line after each of its ordered slices, starting without one; an absent line has quantity 0.
_HISTORY_SQL = """aggregate(_segs,
  array(named_struct('slice', cast(null as bigint), 'lines', 0, 'num', 0L)),
  (seen, s) -> concat(seen, array(CASE WHEN s.has_delete OR element_at(seen, -1).lines = 0
    THEN named_struct('slice', s._slice, 'lines', IF(s.none_present, 1, 0), 'num', IF(s.none_present, cast(s.none_num as bigint), 0L))
    ELSE named_struct('slice', s._slice, 'lines', 1, 'num', IF(s.some_has_set, 0L, element_at(seen, -1).num) + s.some_k) END)))"""


def daily_line_changes(events: DataFrame) -> DataFrame:
    """How each day changes a cart line: (user_id, item_id, day, lines, num), the last two as differences.

    ``lines`` is 1 where the day leaves a line that was not there before, -1 where it takes one away.
    Events must be distinct. Only days with events give rows.
    """
    keys = ["user_id", "item_id"]
    lines = _effects(events, keys, ["second", "hour", "day"]).groupBy(*keys).agg(F.array_sort(F.collect_list(F.struct("_slice", *_FIELDS))).alias("_segs"))
    seen = lines.select(*keys, F.expr(_HISTORY_SQL).alias("_seen"))
    steps = F.zip_with(
        F.slice("_seen", F.lit(1), F.size("_seen") - 1), F.slice("_seen", F.lit(2), F.size("_seen") - 1),
        lambda a, b: F.struct(b["slice"].alias("_start"), (b["lines"] - a["lines"]).alias("lines"), (b["num"] - a["num"]).alias("num")),
    )
    changes = seen.select(*keys, F.inline(steps)).where((F.col("lines") != 0) | (F.col("num") != 0))
    return changes.select(*keys, F.date_from_unix_date((F.col("_start") / 86_400).cast("int")).alias("day"), "lines", "num")


def cart_lines(events: DataFrame, items: DataFrame) -> DataFrame:
    """Current cart lines with item details; redelivered copies of an event id count once.

    Copies of an event are identical rows, so a whole-row distinct removes them
    with a hash aggregate that combines copies map-side (a heavily redelivered
    event never lands whole in one task). Lines of items missing from the
    catalogue never exist (their adds are ignored), which the inner join expresses.
    """
    distinct_events = events.dropDuplicates()
    lines = fold_cart_lines(distinct_events)
    return lines.join(item_details(items), "item_id").select(
        "user_id", "item_id", "item_title", "item_price", "item_image", "num", "created", "updated"
    )


def number_lines(lines: DataFrame) -> DataFrame:
    """Each owner's lines numbered from 1, newest ``created`` first, then by item id."""
    w = Window.partitionBy("user_id").orderBy(F.desc("created"), F.asc("item_id"))
    return lines.withColumn("position", F.row_number().over(w).cast("int"))


CART_JSON_SCHEMA = "array<struct<itemId:bigint,itemTitle:string,itemPrice:bigint,itemImage:string,num:int>>"


def cart_json(lines: DataFrame) -> DataFrame:
    """One JSON array per owner, lines in listing order; null quantities written as JSON null."""
    numbered = number_lines(lines)
    entry = F.struct(
        F.col("position").alias("p"),
        F.struct(F.col("item_id").alias("itemId"), F.col("item_title").alias("itemTitle"),
                 F.col("item_price").alias("itemPrice"), F.col("item_image").alias("itemImage"),
                 F.col("num").alias("num")).alias("v"),
    )
    grouped = numbered.groupBy("user_id").agg(F.array_sort(F.collect_list(entry)).alias("_e"))
    return grouped.select("user_id", F.to_json(F.transform("_e", lambda e: e["v"]), {"ignoreNullFields": "false"}).alias("cart_json"))


def parse_cart_json(text):
    """Parse a cart JSON text; malformed text gives an empty list."""
    parsed = F.from_json(text, CART_JSON_SCHEMA, {"mode": "PERMISSIVE"})
    return F.when(parsed.isNull(), F.array().cast(CART_JSON_SCHEMA)).otherwise(parsed)
