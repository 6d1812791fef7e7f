import os
import random
import shutil

from tablewright.plans import behavior, carts, report_logs
from tablewright.streaming import behavior as sbehavior
from tablewright.streaming import carts as scarts
from tablewright.streaming import io
from tablewright.streaming import logs as slogs


def _split_table(root, name, dest, parts, order=None):
    """A folder of several Parquet files holding the table's rows in order, for a multi-batch stream."""
    import pyarrow.parquet as pq

    table = pq.read_table(f"{root}/{name}.parquet")
    if order:
        table = table.sort_by([(c, "ascending") for c in order])
    folder = os.path.join(dest, f"{name}.parquet")
    os.makedirs(folder)
    size = -(-table.num_rows // parts)
    for i in range(parts):
        pq.write_table(table.slice(i * size, size), os.path.join(folder, f"part-{i:03d}.parquet"))
    for other in ("type_routes", "catalog_items"):
        shutil.copy(f"{root}/{other}.parquet", os.path.join(dest, f"{other}.parquet"))
    return dest


def test_cart_stream_equals_batch_across_restarts(spark, root, tmp_path):
    src = _split_table(root, "cart_events", str(tmp_path / "src"), 4, ["ingest_ts"])
    out = str(tmp_path / "out")
    for _ in range(4):
        got = scarts.stream_cart_state(spark, src, out_dir=out, max_files=1)
    want = carts.current_lines(spark, root)
    assert sorted(got.collect()) == sorted(want.collect())


def test_route_stream_restarts_without_loss_or_duplicates(spark, root, tmp_path):
    src = _split_table(root, "report_lines", str(tmp_path / "src"), 3)
    out = str(tmp_path / "out")
    for _ in range(3):
        got = slogs.stream_route_logs(spark, src, out_dir=out, max_files=1)
    batch = report_logs.routed_rows(report_logs.report_lines(spark, root), report_logs.type_routes(spark, root))
    fields = ["table_name", "log_time", "ip", "type"]
    assert sorted(got.select(*fields).collect(), key=repr) == sorted(batch.select(*fields).collect(), key=repr)
    late = got.where("ds || ' ' || hh || ':' || mi > substr(log_time, 1, 16)").count()
    assert late == 0


def test_slot_counts_stream_matches_batch(spark, root, tmp_path):
    from pyspark.sql import functions as F

    src = _split_table(root, "report_lines", str(tmp_path / "src"), 3)
    got = slogs.stream_slot_counts(spark, src, out_dir=str(tmp_path / "out"), max_files=1)
    routed = slogs.routed_by_event_time(report_logs.report_lines(spark, root), report_logs.type_routes(spark, root))
    want = routed.groupBy(F.window(F.col("ts").cast("timestamp"), "5 minutes").alias("w"), "type").count().select(
        F.col("w.start").cast("timestamp_ntz").alias("window_start"), F.col("w.end").cast("timestamp_ntz").alias("window_end"),
        "type", F.col("count").alias("lines"))
    assert sorted(got.collect()) == sorted(want.collect())


def test_dedup_stream_keeps_earliest(spark, root, tmp_path):
    from pyspark.sql import functions as F

    src = _split_table(root, "behavior_log", str(tmp_path / "src"), 3)
    got = sbehavior.stream_dedup(spark, src, out_dir=str(tmp_path / "out"), max_files=1)
    log = behavior.typed_inputs(behavior.read_table(spark, root, "behavior_log"), behavior.read_table(spark, root, "type_routes"))
    best = log.groupBy("id", F.window(F.col("_ts").cast("timestamp"), "5 minutes").alias("w")).agg(
        F.min(F.struct("_ts", "funnel_rank", "type")).alias("b"))
    want = best.select("id", F.col("w.start").cast("timestamp_ntz").alias("slot_start"), F.col("b._ts").alias("log_time"), F.col("b.type").alias("type"))
    assert sorted(got.drop("ip").collect()) == sorted(want.collect())


def test_change_log_gives_the_current_rows_after_every_batch(spark, tmp_path):
    schema, path, current = "k long, v string", str(tmp_path / "log"), {}
    for batch in range(7):
        changes = {k: f"{batch}-{k}" for k in range(batch % 3, 10, 3)}
        for _ in range(2 if batch in (3, 4) else 1):  # two batches are replayed
            io.write_change_log(spark.createDataFrame(list(changes.items()), schema), batch, path, ["k"], compact_every=2)
        current |= changes
        assert {r.k: r.v for r in io.latest_rows(spark, path, schema, ["k"]).collect()} == current


class Stored:
    """A state variable kept in a dictionary; counts the characters written to it."""

    written = 0

    def __init__(self):
        self.rows = {}

    def updateValue(self, key, value):
        Stored.written += len(str(value))
        self.rows[key] = value

    def update(self, value):
        self.updateValue((), value)

    def get(self):
        return self.rows.get(())

    def exists(self):
        return () in self.rows

    def containsKey(self, key):
        return key in self.rows

    def getValue(self, key):
        return self.rows[key]

    def removeKey(self, key):
        self.rows.pop(key, None)

    def keys(self):
        return iter(self.rows)

    def iterator(self):
        return iter(self.rows.items())


def replayed(events):
    line = None
    for ts, _, action, num in sorted(events, key=lambda e: e[:2]):
        if action == "add":
            line = [line[0] + 1, line[1], ts] if line else [1, ts, ts]
        elif action == "set" and line:
            line = [line[0] if num is None else num, line[1], ts]
        elif action == "delete":
            line = None
    return line


def cart_line():
    line = scarts.CartLine()
    line.deleted, line.events, line.effects = Stored(), Stored(), Stored()
    return line


def test_late_events_change_their_own_hour():
    """Invented events of one cart line in any order, some delivered twice."""
    for seed in range(40):
        rng = random.Random(seed)
        line, seen = cart_line(), {}
        for _ in range(30):
            batch = [(rng.randint(0, 6) * scarts.HOUR // 2, rng.randint(0, 60)) for _ in range(rng.randint(1, 4))]
            batch = [seen.get(e[1], (*e, rng.choice(["add", "add", "add", "set", "set", "delete"][: 6 - seed % 2]), rng.choice([None, 0, 5]))) for e in batch]
            batch = list({e[1]: e for e in batch}.values())
            seen |= {e[1]: e for e in batch}
            assert line.take(batch * rng.choice([1, 2])) == replayed(seen.values())


def test_writes_do_not_grow_with_the_age_of_a_line():
    line, sizes = cart_line(), []
    for hour in range(400):
        Stored.written = 0
        line.take([(hour * scarts.HOUR + 5, hour, "add", None), (hour // 2 * scarts.HOUR + 9, 1000 + hour, "add", None)])
        sizes.append(Stored.written)
    assert max(sizes[-50:]) <= 1.3 * max(sizes[20:70])
