"""Live cart state: cart events folded per (user, item) as they stream in, late or redelivered.

The state of a line is a map from hours to the events of that hour, and one from hours to what
they do to a line. An event changes its own hour only, however late it comes and however long
the line's history is; the line follows from the short effects in order. Hours before the last
delete can no longer matter and leave the state.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from ..operators.carts import ACTIONS, item_details
from ..session import work_path
from ..sources.tables import read_table
from . import io

EVENT_SCHEMA = "event_id bigint, user_id bigint, item_id bigint, action string, num int, event_ts timestamp_ntz, ingest_ts timestamp_ntz"
LINE_SCHEMA = "user_id bigint, item_id bigint, present boolean, num int, created timestamp_ntz, updated timestamp_ntz"
CART_COLUMNS = ["user_id", "item_id", "item_title", "item_price", "item_image", "num", "created", "updated"]
HOUR = 3_600_000_000


def effect_of(events: Iterable[tuple]) -> list:
    """What adds and sets (ts, id, action, num) do, in order: the line they make where none is, and how they change one that is there.

    A line is [num, created, updated]; a change is [replaces, num, updated], where num is the new
    quantity or what is added to the old one.
    """
    line, change = None, [False, 0, None]
    for ts, _, action, num in sorted(events, key=lambda e: (e[0], e[1])):
        step = [False, 1, ts] if action == "add" else [num is not None, num or 0, ts]
        if line is not None:
            line = changed(line, step)
        elif action == "add":
            line = [1, ts, ts]
        change = [True, step[1], ts] if step[0] else [change[0], change[1] + step[1], ts]
    return [line, change]


def changed(line: list | None, change: list) -> list | None:
    replaces, num, updated = change
    return line and [num if replaces else line[0] + num, line[1], updated or line[2]]


class CartLine(StatefulProcessor):
    """Keeps one cart line; emits it, or its absence, for each batch that brings events."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.deleted = handle.getValueState("deleted", "ts bigint, id bigint")
        self.events = handle.getMapState("events", "hour bigint", "events string")
        self.effects = handle.getMapState("effects", "hour bigint", "effect string")

    def take(self, events: Iterable[tuple]) -> list | None:
        """Add events (ts, id, action, num) to the state; the line after them."""
        last = tuple(self.deleted.get()) if self.deleted.exists() else None
        hours: dict[int, dict[int, tuple]] = {}
        latest = max(((ts, number) for ts, number, action, _ in events if action == "delete"), default=None)
        if latest and (last is None or latest > last):
            last = latest
            self.deleted.update(last)
            for (hour,) in list(self.effects.keys()):
                if hour < last[0] // HOUR:
                    self.events.removeKey((hour,))
                    self.effects.removeKey((hour,))
                elif hour == last[0] // HOUR:
                    hours[hour] = {}  # some of its events may be gone
        for event in events:
            if event[2] in ("add", "set") and (last is None or event[:2] > last):
                hours.setdefault(event[0] // HOUR, {})[event[1]] = event
        for hour, new in hours.items():
            if self.events.containsKey((hour,)):
                known = map(tuple, json.loads(self.events.getValue((hour,))[0]))
                new = {e[1]: e for e in known if last is None or e[:2] > last} | new
            self.events.updateValue((hour,), (json.dumps(list(new.values())),))
            self.effects.updateValue((hour,), (json.dumps(effect_of(new.values())),))
        line = None
        for _, (effect,) in sorted((key[0], value) for key, value in self.effects.iterator()):
            made, change = json.loads(effect)
            line = changed(line, change) if line else made
        return line

    def handleInputRows(self, key: tuple, rows: Iterator[pd.DataFrame], timerValues: object) -> Iterator[pd.DataFrame]:
        found = []
        for part in rows:
            stamps = part["event_ts"].astype("datetime64[us]").astype("int64")
            nums = [None if pd.isna(n) else int(n) for n in part["num"]]
            found += [event for event in zip(stamps.tolist(), part["event_id"].tolist(), part["action"], nums) if event[2] in ACTIONS]
        line = self.take(found)
        num, created, updated = line or (None, None, None)
        stamps = [None if t is None else pd.Timestamp(t, unit="us") for t in (created, updated)]
        yield pd.DataFrame([(*key, line is not None, num, *stamps)], columns=["user_id", "item_id", "present", "num", "created", "updated"])

    def close(self) -> None:
        pass


def cart_line_updates(events: DataFrame) -> DataFrame:
    """The current line, or its absence, of every line that a batch touches. Needs the RocksDB state store."""
    return events.groupBy("user_id", "item_id").transformWithStateInPandas(CartLine(), LINE_SCHEMA, "Update", "None")


def current_cart(spark: SparkSession, changes_path: str, items: DataFrame) -> DataFrame:
    """The current-cart table: each line's latest version, present lines of catalogue items only."""
    latest = io.latest_rows(spark, changes_path, LINE_SCHEMA, ["user_id", "item_id"])
    return latest.where("present").join(item_details(items), "item_id").select(*CART_COLUMNS)


def stream_cart_state(spark: SparkSession, root: str, out_dir: str | None = None, max_files: int | None = None) -> DataFrame:
    """Keep the current cart up to date as events stream in; returns the final current cart."""
    out = out_dir or work_path(spark, "stream_cart")
    events = io.stream_table(spark, root, "cart_events", EVENT_SCHEMA, max_files)
    sink = f"{out}/changes"
    with io.rocksdb_state(spark):
        query = (
            cart_line_updates(events).writeStream.outputMode("update").option("checkpointLocation", f"{out}/checkpoint")
            .foreachBatch(lambda df, batch_id: io.write_change_log(df, batch_id, sink, ["user_id", "item_id"]))
            .trigger(availableNow=True).start()
        )
        io.run_to_end(query)
    return current_cart(spark, sink, read_table(spark, root, "catalog_items"))
