"""Streaming jobs over a landing folder of several message files.

Each file is one micro-batch (``max_files=1``).  The final results must equal
the batch jobs over the union of the files, whatever the batch boundaries,
and a restart from the checkpoint must neither lose nor double anything.
"""

from __future__ import annotations

import datetime as dt
import json
import os
import random
import time

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from roomflow.plans import batch, streams
from roomflow.sources import store
from roomflow.streaming import live

from conftest import assert_same_rows

UTC = dt.timezone.utc
SCHEMA = pa.schema(
    [
        ("delivery_id", pa.int64()),
        ("routing_key", pa.string()),
        ("body", pa.binary()),
        ("ingest_ts", pa.timestamp("us", tz="UTC")),
        ("redelivered", pa.bool_()),
    ]
)


def msg(delivery_id, body, ingest=dt.datetime(2023, 3, 6, tzinfo=UTC), redelivered=False):
    return (delivery_id, "sensor", body if isinstance(body, bytes) else body.encode(), ingest, redelivered)


# Made-up sensor messages for the test: three people over three days, with a
# copy of one delivery in a later file, a redelivery under a new id, an event
# arriving after later days were seen, and malformed or skewed messages.
FILES = [
    [
        msg(1, "100123\n20230301\n8:00:00\nKitchen"),
        msg(2, "100123\n20230301\n9:30:00\nBedroom"),
        msg(3, "0100123\n20230301\n9:31:00\nKitchen"),
        msg(4, "bad\nbody"),
        msg(5, b"\xff\xfe\n20230301\n1:00:00\nKitchen"),
    ],
    [
        msg(6, "100123\n20230302\n10:00:00\nKitchen\n"),
        msg(7, "200200\n20230302\n23:59:59\nLiving room\nextra"),
        msg(2, "100123\n20230301\n9:30:00\nBedroom"),
        msg(8, "100123\n20230302\n10:00:00\nKitchen", redelivered=True),
        msg(9, "200200\n20230302\n24:00:00\nKitchen"),
    ],
    [
        msg(10, "100123\n20230301\n23:00:00\nBathroom"),
        msg(11, "200200\n20230303\n0:00:00\nKitchen"),
        msg(12, "200200\n20180101\n0:00:00\nKitchen"),
        msg(13, "", ingest=None),
    ],
]


def land(folder: str, files) -> None:
    """Write each list of messages as its own room_messages.parquet file, oldest first."""
    for i, rows in enumerate(files):
        sub = os.path.join(folder, f"part{i:03d}")
        os.makedirs(sub, exist_ok=True)
        table = pa.Table.from_pylist([dict(zip(SCHEMA.names, r)) for r in rows], schema=SCHEMA)
        pq.write_table(table, os.path.join(sub, "room_messages.parquet"))
        time.sleep(0.05)


def union_folder(folder: str, files) -> str:
    """All messages in one file, for the batch jobs."""
    os.makedirs(folder, exist_ok=True)
    rows = [r for f in files for r in f]
    table = pa.Table.from_pylist([dict(zip(SCHEMA.names, r)) for r in rows], schema=SCHEMA)
    pq.write_table(table, os.path.join(folder, "room_messages.parquet"))
    return folder


def test_flagship_stream_restarts_to_batch_result(spark, scratch_dir):
    landing = os.path.join(scratch_dir, "landing")
    out = os.path.join(scratch_dir, "out")
    land(landing, FILES[:2])
    streams.run_movement_counts(spark, landing, out_dir=out)
    first = store.read_counts(spark, f"{out}/counts").collect()
    assert first, "the first run wrote counts"

    land(os.path.join(landing, "later"), FILES[2:])
    streams.run_movement_counts(spark, landing, out_dir=out)

    whole = union_folder(os.path.join(scratch_dir, "whole"), FILES)
    counts = batch.keyed_events(spark, whole)
    expected = batch.daily_movement_counts(spark, whole)
    assert counts.count() == 8
    assert_same_rows(store.read_counts(spark, f"{out}/counts").collect(), expected.collect())

    topic = live.read_topic(spark, f"{out}/topic").select("routing_key", "body")
    assert_same_rows(topic.collect(), batch.encode_notifications(spark, whole).collect())

    logged = live.read_log(spark, f"{out}/log").select("log_line")
    assert_same_rows(logged.collect(), batch.log_lines(spark, whole).collect())

    quarantine = spark.read.parquet(f"{out}/quarantine").select("delivery_id", "reason").dropDuplicates()
    assert sorted(r.delivery_id for r in quarantine.collect()) == [4, 5, 9, 12, 13]


def test_counts_do_not_depend_on_batch_boundaries(spark, scratch_dir):
    landing = os.path.join(scratch_dir, "landing")
    land(landing, FILES)
    whole = union_folder(os.path.join(scratch_dir, "whole"), FILES)
    assert_same_rows(
        streams.stream_daily_counts(spark, landing, max_files=1).collect(), batch.daily_movement_counts(spark, whole).collect()
    )
    panes = streams.stream_accumulating_panes(spark, landing, max_files=1)
    # person 100123 on 2023-03-01 is counted in the first file and again in the third
    totals = sorted(
        (r.batch_id, r.move_count)
        for r in panes.collect()
        if r.part_id == "100123" and r.day == dt.date(2023, 3, 1)
    )
    assert totals == [(0, 2), (2, 3)]


def test_stream_side_outputs_match_batch(spark, scratch_dir):
    landing = os.path.join(scratch_dir, "landing")
    land(landing, FILES)
    whole = union_folder(os.path.join(scratch_dir, "whole"), FILES)
    assert_same_rows(
        streams.stream_redelivery_dedup(spark, landing, max_files=1).collect(), batch.drop_redeliveries(spark, whole).collect()
    )
    assert_same_rows(streams.stream_lag_report(spark, landing, max_files=1).collect(), batch.lag_report(spark, whole).collect())
    quarantined = streams.stream_malformed_quarantine(spark, landing, max_files=1).select("delivery_id", "reason")
    assert sorted(map(tuple, quarantined.collect())) == [
        (4, "too_few_fields"),
        (5, "bad_encoding"),
        (9, "bad_timestamp"),
        (12, "skew_past"),
        (13, "too_few_fields"),
    ]
    as_late_as_possible = dt.datetime(2100, 1, 1, tzinfo=UTC)
    assert_same_rows(
        streams.stream_room_occupancy(spark, landing, max_files=1).collect(),
        batch.room_occupancy(spark, whole, as_of=as_late_as_possible).collect(),
    )


def test_stream_fan_out_pairs_log_and_topic(spark, scratch_dir):
    landing = os.path.join(scratch_dir, "landing")
    land(landing, FILES)
    rows = streams.stream_fan_out(spark, landing).collect()
    assert rows and all(r.log_line is not None and r.body is not None for r in rows)
    by_key = {(r.part_id, r.day): r for r in rows}
    row = by_key[("100123", dt.date(2023, 3, 1))]
    assert row.log_line == "On 1/3/23, person 100123 moved 3 times"
    assert bytes(row.body) == b"2023-03-01T23:59:59.999Z,3"


def test_live_alerts_fire_for_a_silent_person(spark, scratch_dir):
    landing = os.path.join(scratch_dir, "landing")
    day1 = dt.datetime(2023, 3, 1, tzinfo=UTC)

    def at(days, hours):
        return day1 + dt.timedelta(days=days, hours=hours)

    def body(p, t, room):
        return f"{p}\n{t:%Y%m%d}\n{t:%H:%M:%S}\n{room}"

    # Made-up events: p1 visits the kitchen on day 1, then stays in the
    # bedroom and goes silent; p2 keeps sending from the bathroom.
    files = [
        [msg(1, body("p1", at(0, 12), "Kitchen"), at(0, 12)), msg(2, body("p1", at(0, 13), "Bedroom"), at(0, 13)),
         msg(3, body("p2", at(0, 10), "Bathroom"), at(0, 10))],
        [msg(4, body("p1", at(1, 9), "Bedroom"), at(1, 9))],
        [msg(5, body("p2", at(2, 10), "Bathroom"), at(2, 10))],
    ]
    land(landing, files)
    pq.write_table(
        pa.table({"limit_id": [1], "part_id": pa.array([None], pa.string()), "room": ["Bedroom"],
                  "max_stay_s": [3600]}),
        os.path.join(landing, "stay_limits.parquet"),
    )
    pq.write_table(
        pa.table({"rule_id": ["lunch"], "part_id": pa.array([None], pa.string()), "room": ["Kitchen"],
                  "start_s": pa.array([11 * 3600], pa.int32()), "remind_s": pa.array([15 * 3600], pa.int32()),
                  "warn_s": pa.array([17 * 3600], pa.int32())}),
        os.path.join(landing, "visit_rules.parquet"),
    )
    got = sorted(
        (r.part_id, r.kind, r.day, r.alert_at) for r in streams.live_alerts_stream(spark, landing, max_files=1).collect()
    )

    def naive(t):
        return t.replace(tzinfo=None)

    def d(n):
        return (day1 + dt.timedelta(days=n)).date()

    assert got == sorted([
        ("p1", "overstay", None, naive(at(0, 14))),
        ("p1", "reminder", d(1), naive(at(1, 15))),
        ("p1", "warning", d(1), naive(at(1, 17))),
        ("p2", "reminder", d(0), naive(at(0, 15))),
        ("p2", "warning", d(0), naive(at(0, 17))),
        ("p2", "reminder", d(1), naive(at(1, 15))),
        ("p2", "warning", d(1), naive(at(1, 17))),
    ])


def test_late_events_give_the_batch_alerts(spark, scratch_dir):
    """Made-up events of a busy and a quiet person, out of order within the allowed lateness."""
    rng, start = random.Random(4), dt.datetime(2023, 3, 1, tzinfo=UTC)
    events = [("busy", 60 * i, rng.choice(["Kitchen", "Bedroom", "Hall"])) for i in range(0, 3 * 1440, 7)]
    events += [("quiet", 3600 * h // 60 * 60, rng.choice(["Kitchen", "Bedroom"])) for h in range(0, 72, 5)]
    events += [("clock", 60 * 24 * 60 * 4 + 3600, "Hall")]
    arrival = sorted(events, key=lambda e: e[1] + rng.randrange(800))
    rows = []
    for i, (who, at, room) in enumerate(arrival):
        t = start + dt.timedelta(seconds=at)
        rows.append(msg(i, f"{who}\n{t:%Y%m%d}\n{t:%H:%M:%S}\n{room}", t))
    landing = os.path.join(scratch_dir, "landing")
    land(landing, [rows[i : i + 120] for i in range(0, len(rows), 120)])
    whole = union_folder(os.path.join(scratch_dir, "whole"), [rows])
    for folder in (landing, whole):
        pq.write_table(
            pa.table({"limit_id": [1, 2], "part_id": pa.array([None, "busy"]), "room": ["Bedroom", "Bedroom"], "max_stay_s": [5400, 600]}),
            os.path.join(folder, "stay_limits.parquet"),
        )
        pq.write_table(
            pa.table({"rule_id": ["lunch"], "part_id": pa.array([None], pa.string()), "room": ["Kitchen"],
                      "start_s": pa.array([43200], pa.int32()), "remind_s": pa.array([43800], pa.int32()),
                      "warn_s": pa.array([54000], pa.int32())}),
            os.path.join(folder, "visit_rules.parquet"),
        )
    # the watermark ends 15 minutes before the last event
    as_of = start + dt.timedelta(days=4, hours=1, minutes=-15)
    live_rows = streams.live_alerts_stream(spark, landing, max_files=1).select("part_id", "kind", "room", "alert_at")
    overstays = batch.overstay_alerts(spark, whole, as_of=as_of).select("part_id", F.lit("overstay"), "room", "alert_at")
    missed = batch.missed_visit_alerts(spark, whole, as_of=as_of).filter("part_id <> 'clock'").select("part_id", "level", F.lit("Kitchen"), "alert_at")
    expected = overstays.union(missed).collect()
    assert len(expected) > 10
    assert_same_rows(live_rows.filter("part_id <> 'clock'").collect(), expected)


def test_side_streams_restart_where_they_stopped(spark, scratch_dir):
    landing, whole = os.path.join(scratch_dir, "landing"), union_folder(os.path.join(scratch_dir, "whole"), FILES)
    jobs = {
        streams.stream_daily_counts: batch.daily_movement_counts,
        streams.stream_redelivery_dedup: batch.drop_redeliveries,
        streams.stream_lag_report: batch.lag_report,
        streams.stream_room_occupancy: lambda s, d: batch.room_occupancy(s, d, as_of=dt.datetime(2100, 1, 1, tzinfo=UTC)),
    }
    for part in (FILES[:2], FILES[2:]):
        land(os.path.join(landing, f"from{len(part)}"), part)
        results = {job: job(spark, landing, out_dir=os.path.join(scratch_dir, job.__name__)) for job in jobs}
    for job, whole_job in jobs.items():
        assert_same_rows(results[job].collect(), whole_job(spark, whole).collect())


def test_lag_stream_reports_events_from_long_ago(spark, scratch_dir):
    def old(i, days_ago, arrived):
        t = arrived - dt.timedelta(days=days_ago)
        return msg(i, f"p\n{t:%Y%m%d}\n{t:%H:%M:%S}\nHall", arrived)

    arrived = dt.datetime(2023, 3, 6, tzinfo=UTC)
    files = [[old(1, -0.9, arrived)], [old(2, 999.9, arrived)], [old(3, 999.5, arrived)]]
    landing = os.path.join(scratch_dir, "landing")
    land(landing, files)
    whole = union_folder(os.path.join(scratch_dir, "whole"), files)
    assert_same_rows(streams.stream_lag_report(spark, landing, max_files=1).collect(), batch.lag_report(spark, whole).collect())


def test_lag_stream_reports_arrivals_from_years_ago(spark, scratch_dir):
    def at(i, arrived):
        return msg(i, f"p\n{arrived:%Y%m%d}\n{arrived:%H:%M:%S}\nHall", arrived + dt.timedelta(minutes=i))

    new, old = dt.datetime(2023, 3, 6, tzinfo=UTC), dt.datetime(2020, 3, 1, tzinfo=UTC)
    files = [[at(1, new)], [at(2, old), at(1, new)], [at(3, old)]]
    landing, whole = os.path.join(scratch_dir, "landing"), union_folder(os.path.join(scratch_dir, "whole"), files)
    for i in range(len(files)):  # each call goes on from the checkpoint of the one before
        land(os.path.join(landing, str(i)), files[i : i + 1])
        report = streams.stream_lag_report(spark, landing, out_dir=os.path.join(scratch_dir, "out"))
    assert_same_rows(report.collect(), batch.lag_report(spark, whole).collect())


def test_no_notice_is_too_late_for_the_subscriber(spark, scratch_dir):
    names = ["notice_id", "routing_key", "body", "published_ts"]
    late = [(2, "p", b"2023-01-30T23:59:59.999Z,4", dt.datetime(2023, 1, 30, tzinfo=UTC))]
    out = os.path.join(scratch_dir, "out")
    for i, rows in enumerate([[(1, "p", b"2023-03-01T23:59:59.999Z,3", dt.datetime(2023, 3, 1, tzinfo=UTC))], late, late]):
        folder = os.path.join(scratch_dir, "landing", str(i))
        os.makedirs(folder)
        table = pa.table([pa.array(c) for c in zip(*rows)], names=names)
        pq.write_table(table, os.path.join(folder, "movement_notices.parquet"))
        got = streams.notification_client(spark, os.path.join(scratch_dir, "landing"), out_dir=out)
    assert sorted(r["notice_id"] for r in got.collect()) == [1, 2]


def test_streams_read_tables_that_are_folders_of_part_files(spark, scratch_dir):
    tables, out = os.path.join(scratch_dir, "tables"), os.path.join(scratch_dir, "out")
    parts = os.path.join(tables, "room_messages.parquet")
    os.makedirs(parts)
    whole = union_folder(os.path.join(scratch_dir, "whole"), FILES)
    for i, rows in enumerate(FILES):  # each part lands after the stream took in the ones before
        table = pa.Table.from_pylist([dict(zip(SCHEMA.names, r)) for r in rows], schema=SCHEMA)
        pq.write_table(table, os.path.join(parts, f"part-{i:04d}.parquet"))
        counts = streams.stream_daily_counts(spark, tables, out_dir=out)
    assert_same_rows(counts.collect(), batch.daily_movement_counts(spark, whole).collect())


FOLDER_JOBS = [
    "movement_count_stream",
    "notification_client",
    "result_store",
    "sensor_to_subscriber",
    "stream_accumulating_panes",
    "stream_daily_counts",
    "stream_lag_report",
    "stream_fan_out",
    "stream_late_data",
    "stream_malformed_quarantine",
    "stream_redelivery_dedup",
    "stream_room_occupancy",
    "live_alerts_stream",
]


@pytest.mark.parametrize("job", FOLDER_JOBS)
def test_job_gives_the_same_rows_from_part_files(spark, data_root, scratch_dir, job):
    source = f"{data_root}/sf0.001"
    for name in ("room_messages", "reading_lines", "movement_notices", "topic_bindings", "stay_limits", "visit_rules"):
        table = pq.read_table(f"{source}/{name}.parquet")
        half = table.num_rows // 2
        os.mkdir(f"{scratch_dir}/{name}.parquet")
        for i, part in enumerate((table.slice(0, half), table.slice(half))):
            pq.write_table(part, f"{scratch_dir}/{name}.parquet/part-{i}.parquet")
    run = getattr(streams, job)
    assert_same_rows(run(spark, scratch_dir).collect(), run(spark, source).collect())
