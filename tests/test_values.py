"""Results on small made-up tables, worked out by hand or by plain Python."""

from __future__ import annotations

import datetime as dt
import os
import statistics
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from roomflow.operators import notifications, profile, rooms
from roomflow.plans import batch
from roomflow.sources import csv_lines, store

from conftest import assert_same_rows

UTC = dt.timezone.utc
# Made-up export lines, some of them malformed on purpose.
LINES = [
    "part_id,ts_date,ts_time,room",
    "17,20230301,8:00:00,Kitchen",
    '"17",20230301,9:00:00,"Bed ""big"" room"',
    "",
    "17,20230301,9:30:00",
    '17,20230301,"9:30:00,Hall',
    "18,20230302,10:00:00,Kitchen",
    "18,20230302,10:00:00,Kitchen",
    "0018,20230230,10:00:00,",
    '19,20230303,11:00:00,"' + 'x""' * 20_000 + '"',
]


@pytest.fixture()
def exports(scratch_dir):
    columns = {
        "line_id": pa.array(range(len(LINES)), pa.int64()),
        "file_name": ["a.csv"] * len(LINES),
        "line_no": pa.array(range(1, len(LINES) + 1), pa.int32()),
        "line": LINES,
    }
    pq.write_table(pa.table(columns), os.path.join(scratch_dir, "reading_lines.parquet"))
    return scratch_dir


GOOD = [
    (1, "17", "20230301", "8:00:00", "Kitchen"),
    (2, "17", "20230301", "9:00:00", 'Bed "big" room'),
    (6, "18", "20230302", "10:00:00", "Kitchen"),
    (7, "18", "20230302", "10:00:00", "Kitchen"),
    (8, "0018", "20230230", "10:00:00", None),
    (9, "19", "20230303", "11:00:00", 'x"' * 20_000),
]


def test_csv_scan_reads_good_lines_and_sets_bad_ones_aside(spark, exports, scratch_dir):
    out = os.path.join(scratch_dir, "out")
    assert_same_rows(batch.csv_scan(spark, exports, out_dir=out).collect(), GOOD)
    bad = spark.read.parquet(f"{out}/quarantine").select("line_id", "issue")
    assert_same_rows(bad.collect(), [(4, "wrong_field_count"), (5, "bad_quoting")])


def test_first_and_encoded_readings(spark, exports):
    readings = csv_lines.read_readings(spark.read.parquet(f"{exports}/reading_lines.parquet"))
    assert_same_rows(csv_lines.first_readings(readings, 2).collect(), GOOD[:2])
    bodies = [(i, "\n".join(v or "" for v in row).encode()) for i, *row in GOOD]
    assert_same_rows(batch.encode_readings(spark, exports).select("line_id", "body").collect(), bodies)
    assert_same_rows(batch.sensor_csv_ingest(spark, exports).select("line_id", "body").collect(), bodies)


def test_csv_daily_counts_count_repeated_lines(spark, exports):
    expected = [("17", dt.date(2023, 3, 1), 2), ("18", dt.date(2023, 3, 2), 2), ("19", dt.date(2023, 3, 3), 1)]
    assert_same_rows(batch.csv_daily_counts(spark, exports).collect(), expected)


def test_inferred_types_follow_the_values(spark, exports):
    assert dict(batch.csv_inferred_scan(spark, exports).dtypes) == {"part_id": "int", "ts_date": "int", "ts_time": "string", "room": "string"}


VIEW = "part_id long, ts_date long, ts_time string, room string"


def test_profile_statistics(spark):
    rows = [(i, i * i % 7, None if i % 4 == 0 else "t", f"r{i % 3}") for i in range(1, 12)] + [(1, 1, "t", "r1")]
    view = spark.createDataFrame(rows, VIEW)
    repeated = sum(n - 1 for n in Counter(rows).values())
    assert_same_rows(profile.profile_overview(view).collect(), [(12, 4, 2, repeated)])
    for exact in (True, False):
        stats = {r["column_name"]: r for r in profile.profile_columns(view, exact).collect()}
        for i, name in enumerate(view.columns):
            values = [r[i] for r in rows if r[i] is not None]
            assert (stats[name]["n_null"], stats[name]["n_distinct"]) == (12 - len(values), len(set(values)))
        ids = [r[0] for r in rows]
        assert stats["part_id"]["mean"] == pytest.approx(statistics.mean(ids))
        assert stats["part_id"]["stddev"] == pytest.approx(statistics.stdev(ids))
    q = profile.profile_columns(view).where("column_name = 'part_id'").first()
    assert [q["q1"], q["median"], q["q3"]] == statistics.quantiles(ids, n=4, method="inclusive")
    r = profile.profile_correlations(view).first()["r"]
    assert r == pytest.approx(statistics.correlation(ids, [x[1] for x in rows]))
    top = profile.profile_top_values(view, 2).where("column_name = 'room'").select("value_rank", "top_value", "n_values")
    assert_same_rows(top.collect(), [(1, "r1", 5), (2, "r2", 4)])
    bins = profile.profile_histogram(view, ["part_id"], bins=5).select("bin", "n_values").collect()
    assert_same_rows(bins, [(1, 3), (2, 2), (3, 2), (4, 2), (5, 3)])


def test_value_ranges_stay_balanced_beside_a_huge_id(spark):
    ids = [n for n in range(4000) for _ in range(1 + n % 3)] + [10**17]
    values = spark.createDataFrame([(n,) for n in ids], "id long")
    counted = profile.running_counts(values, "id", ranges=8)
    before = {r["id"]: r["_before"] for r in counted.collect()}
    assert before == {n: i for i, n in reversed(list(enumerate(ids)))}
    stored = counted.inputFiles()[0]
    sizes = [r["count"] for r in spark.read.parquet(stored.rsplit("/", 1)[0]).groupBy("_part").count().collect()]
    assert len(sizes) == 8 and max(sizes) < 2 * 4001 / 8
    assert profile.exact_quantiles(values, "id").first()["quantiles"] == statistics.quantiles(ids, n=4, method="inclusive")
    assert profile.exact_quantiles(values.limit(0), "id").first()["quantiles"] == [None] * 3


def test_profile_of_empty_and_constant_columns(spark):
    assert tuple(profile.profile_overview(spark.createDataFrame([], VIEW)).first()) == (0, 4, 0, 0)
    constant = spark.range(1000).select(F.lit(123456789).alias("part_id"), F.col("id").alias("ts_date")).repartition(13)
    assert profile.profile_correlations(constant).first()["r"] is None
    assert profile.profile_rank_correlations(constant).first()["r"] is None


def test_approximate_visitors_are_exact_in_small_groups(spark):
    rows = [(f"{'0' * (i % 3)}{i}" if i else "", dt.datetime(2023, 3, 1 + i % 2, tzinfo=UTC), f"room{i % 5}") for i in range(400)]
    events = spark.createDataFrame(rows + rows[:50], "part_id string, event_ts timestamp, room string")
    assert_same_rows(rooms.room_popularity(events, approximate=True).collect(), rooms.room_popularity(events).collect())


def test_merging_an_increment_again_changes_nothing(spark, scratch_dir):
    counts = "part_id string, day date, move_count long"
    day = dt.date(2023, 3, 1)
    path = os.path.join(scratch_dir, "counts")
    store.merge_counts(spark.createDataFrame([("a", day, 2), ("b", day, 1)], counts), path, "first")
    for _ in range(2):
        store.merge_counts(spark.createDataFrame([("a", day, 3), ("c", day, 1)], counts), path, "second")
        assert_same_rows(store.read_merged_counts(spark, path).collect(), [("a", day, 5), ("b", day, 1), ("c", day, 1)])


def message_folder(folder, bodies):
    at = dt.datetime(2023, 3, 6, tzinfo=UTC)
    table = {"delivery_id": list(range(len(bodies))), "routing_key": ["q"] * len(bodies), "body": bodies, "ingest_ts": [at] * len(bodies), "redelivered": [False] * len(bodies)}
    pq.write_table(pa.table(table), os.path.join(folder, "room_messages.parquet"))
    return folder


def test_malformed_messages_fill_the_quarantine(spark, scratch_dir):
    bodies = [b"p\n20230301\n8:00:00\nHall", b"p\n20230301", b"p\n20230301\n8:00:00\nHall\nextra", b"\xff\n1\n2\n3", b"p\n20230230\n8:00:00\nHall"]
    out = os.path.join(scratch_dir, "out")
    report = batch.malformed_messages(spark, message_folder(scratch_dir, bodies), out_dir=out)
    assert_same_rows(report.select("delivery_id", "issue").collect(), [(1, "too_few_fields"), (2, "extra_fields"), (3, "bad_encoding"), (4, "bad_timestamp")])
    assert sorted(r["delivery_id"] for r in spark.read.parquet(f"{out}/quarantine").collect()) == [1, 3, 4]


def test_alerts_worked_out_by_hand(spark, scratch_dir):
    # p sits in the bedroom from 8:00 to 10:30 and enters the kitchen at 12:30; q never does.
    bodies = [b"p\n20230301\n8:00:00\nBedroom", b"p\n20230301\n10:30:00\nHall", b"p\n20230301\n12:30:00\nKitchen", b"q\n20230301\n9:00:00\nHall"]
    folder = message_folder(scratch_dir, bodies)
    pq.write_table(
        pa.table({"limit_id": [1, 2], "part_id": pa.array([None, "p"]), "room": ["Bedroom", "Bedroom"], "max_stay_s": [99_999, 7200]}),
        os.path.join(folder, "stay_limits.parquet"),
    )
    rule = {"rule_id": ["lunch"], "part_id": pa.array([None], pa.string()), "room": ["Kitchen"]}
    hours = {"start_s": 11, "remind_s": 12, "warn_s": 14}
    pq.write_table(pa.table(rule | {k: pa.array([h * 3600], pa.int32()) for k, h in hours.items()}), os.path.join(folder, "visit_rules.parquet"))
    as_of = dt.datetime(2023, 3, 1, 15, tzinfo=UTC)
    overstays = batch.overstay_alerts(spark, folder, as_of=as_of).select("part_id", "room", "alert_at")
    at = lambda hour: dt.datetime(2023, 3, 1, hour)
    assert_same_rows(overstays.collect(), [("p", "Bedroom", at(10))])
    missed = batch.missed_visit_alerts(spark, folder, as_of=as_of).select("part_id", "level", "alert_at")
    assert_same_rows(missed.collect(), [("p", "reminder", at(12)), ("q", "reminder", at(12)), ("q", "warning", at(14))])
    digest = batch.daily_alert_digest(spark, folder, as_of=as_of)
    counts = {r["part_id"]: sum(v for v in r if isinstance(v, int)) for r in digest.collect()}
    assert counts == {"p": 2, "q": 2}


def test_notices_render_as_sentences(spark):
    day = dt.datetime(2023, 3, 1, tzinfo=UTC)
    rows = [(1, "p", b"2023-03-01T23:59:59.999Z,3", day), (2, "p", b"no count", day)]
    notices = spark.createDataFrame(rows, "notice_id long, routing_key string, body binary, published_ts timestamp")
    text = {r["notice_id"]: r["message_text"] for r in notifications.render_notifications(notifications.decode_notifications(notices)).collect()}
    assert "3" in text[1] and "p" in text[1] and "between" in text[1]
    assert text.get(2) is None
