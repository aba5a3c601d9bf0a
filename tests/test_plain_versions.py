"""Room, visit, history and store operators against plain Python on made-up events."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from roomflow.operators import messages, movement, notifications, rooms, stays
from roomflow.plans import history, periods
from roomflow.sources import store
from roomflow.streaming import live

DAY = dt.timedelta(days=1)
START = dt.datetime(2023, 3, 1)
ROOMS = ["hall", "kitchen", "yard", "Küche"]


def day_of(ts):
    return ts.date()


def midnight(day):
    return dt.datetime.combine(day, dt.time())


@pytest.fixture(scope="module")
def rows():
    """(part_id, event_ts, room): quiet and busy people, several events in one second, silent days, midnight itself."""
    pick = random.Random(11)
    found = [("7", START + DAY * d, "hall") for d in (0, 1, 5)]
    for person, n in (("1", 400), ("01", 60), (" 1", 7), ("2", 1)):
        for _ in range(n):
            found.append((person, START + dt.timedelta(seconds=pick.randrange(9 * 86400) // pick.choice([1, 1, 600])), pick.choice(ROOMS)))
    return found


@pytest.fixture(scope="module")
def events(spark, rows):
    return spark.createDataFrame(rows, "part_id string, event_ts timestamp, room string").repartition(5).persist()


@pytest.fixture(scope="module")
def plain_stays(rows):
    """(part_id, room, entered_at, left_at) by walking through each person's events."""
    found = []
    for person in {r[0] for r in rows}:
        open_ = None
        for ts, room in sorted((r[1], r[2]) for r in rows if r[0] == person):
            if open_ and open_[1] == room:
                continue
            if open_:
                found.append((person, open_[1], open_[0], ts))
            open_ = (ts, room)
        found.append((person, open_[1], open_[0], None))
    return found


def collected(df):
    return Counter(tuple(r) for r in df.collect())


def seconds(a, b):
    return int((b - a).total_seconds())


@pytest.mark.parametrize("bucket_rows", [20, 2_000_000])
def test_room_changes_transitions_and_times(events, rows, plain_stays, bucket_rows):
    changes, moves, times, per_day = Counter(), Counter(), defaultdict(list), Counter()
    for person, ts, _ in rows:
        changes[person, day_of(ts)] += 0
    ordered = sorted(plain_stays, key=lambda s: (s[0], s[2], s[3] or dt.datetime.max))
    for a, b in zip(ordered, ordered[1:]):
        if a[0] == b[0]:
            changes[a[0], day_of(a[3])] += 1
            moves[a[1], b[1]] += 1
    for person, room, entered, left in plain_stays:
        if left:
            times[person, room].append(seconds(entered, left))
            day = day_of(entered)
            while midnight(day) < left:
                per_day[person, room, day] += seconds(max(entered, midnight(day)), min(left, midnight(day) + DAY))
                day += DAY
    assert collected(stays.room_changes(events, bucket_rows)) == Counter((*k, n) for k, n in changes.items())
    assert collected(stays.room_transitions(events, bucket_rows)) == Counter((*k, n) for k, n in moves.items())
    found = stays.stays(events, bucket_rows)
    assert collected(stays.time_in_rooms(found)) == Counter((*k, len(v), sum(v), max(v)) for k, v in times.items())
    assert collected(stays.room_time_per_day(found)) == Counter((*k, n) for k, n in per_day.items() if n)


@pytest.mark.parametrize("bucket_rows", [20, 2_000_000])
def test_activity_bouts(events, rows, bucket_rows):
    expected = Counter()
    for person in {r[0] for r in rows}:
        bout = []
        for ts, room in [*sorted((r[1], r[2]) for r in rows if r[0] == person), (dt.datetime.max, None)]:
            if bout and (ts - bout[-1][0]).total_seconds() >= 900:
                expected[person, bout[0][0], bout[-1][0], len(bout), len({r for _, r in bout})] += 1
                bout = []
            bout.append((ts, room))
    assert collected(stays.activity_bouts(events, 900, bucket_rows)) == expected


def test_occupancy_and_popularity(events, rows):
    def present(at):
        latest = {p: max(e for e in ((r[1], r[2]) for r in rows if r[0] == p) if e[0] <= at) for p in {r[0] for r in rows if r[1] <= at}}
        return Counter(room for _, room in latest.values())

    first, hours = START + 30 * dt.timedelta(hours=1), 40
    utc = dt.timezone.utc
    assert collected(rooms.room_occupancy(events, first.replace(tzinfo=utc))) == Counter(present(first).items())
    timeline = rooms.room_occupancy_timeline(events, first.replace(tzinfo=utc), (first + hours * dt.timedelta(hours=1)).replace(tzinfo=utc))
    moments = [first + h * dt.timedelta(hours=1) for h in range(hours + 1)]
    assert collected(timeline) == Counter((at, room, n) for at in moments for room, n in present(at).items())
    entries = Counter((r[2], day_of(r[1])) for r in rows)
    visitors = {k: len({r[0] for r in rows if (r[2], day_of(r[1])) == k}) for k in entries}
    assert collected(rooms.room_popularity(events)) == Counter((*k, n, visitors[k]) for k, n in entries.items())


def test_daily_summary_history_and_repeats(events, rows):
    days = defaultdict(list)
    for person, ts, room in rows:
        days[person, day_of(ts)].append((ts, room))
    counts = movement.daily_movement_counts(events)
    summary = rooms.daily_activity_summary(counts, stays.room_changes(events), events).drop("changes")
    assert collected(summary) == Counter((*k, len(v), len({r for _, r in v}), min(v)[0], max(v)[0]) for k, v in days.items())
    people = defaultdict(list)
    for (person, _), v in days.items():
        people[person].append(len(v))
    assert collected(movement.movement_history(counts)) == Counter((p, len(v), sum(v), min(v), max(v), sum(v) / len(v)) for p, v in people.items())
    assert collected(messages.drop_redeliveries(events)) == Counter(set(rows))


def test_audit_and_second_audit(spark):
    day, schema = dt.date(2023, 3, 1), "part_id string, day date, move_count long"
    true = spark.createDataFrame([("a", day, 5), ("b", day, 5), ("c", day, 5), ("d", day, 5)], schema)
    told = spark.createDataFrame([("b", day, 3), ("c", day, 5), ("d", day, 6), ("home.a", day, 5)], schema)
    audit = notifications.notification_audit(true, told)
    wrong = [("d", day, 5, 6, "ahead"), ("home.a", day, None, 5, "unfounded")]
    assert collected(audit) == Counter([("a", day, 5, None, "missing"), ("b", day, 5, 3, "behind"), *wrong])
    sent = notifications.corrections(audit)
    assert {bytes(r.body) for r in sent.collect()} == {b"2023-03-01T23:59:59.999Z,5"}
    day_sent, count = notifications.decode_body(F.col("body"))
    again = told.union(sent.select("routing_key", day_sent, count)).groupBy("part_id", "day").agg(F.max("move_count").alias("move_count"))
    assert collected(notifications.notification_audit(true, again)) == Counter(wrong)


def as_messages(spark, rows):
    """Queue messages with the events ``rows``, numbered in their order."""
    made = [(i, f"{p}\n{ts:%Y%m%d}\n{ts:%H:%M:%S}\n{room}".encode()) for i, (p, ts, room) in enumerate(rows)]
    found = spark.createDataFrame(made, "delivery_id long, body binary")
    return found.select("delivery_id", F.lit("q").alias("routing_key"), "body", F.lit(None).cast("timestamp").alias("ingest_ts"), F.lit(False).alias("redelivered"))


@pytest.mark.parametrize("cut", ["by time", "mixed"])
def test_history_runs_equal_one_full_run(spark, scratch_dir, events, rows, cut):
    ordered = sorted(rows, key=lambda r: r[1]) if cut == "by time" else rows
    msgs = as_messages(spark, ordered).persist()
    bounds = [0, 150, 151, 400, len(rows)]
    for run, (low, high) in enumerate(zip(bounds, bounds[1:]), 1):
        new = msgs.filter(F.col("delivery_id").between(low, high - 1))
        if run == 3:  # a run that stopped before its end shows nothing, and is repeated
            before = collected(history.read_stays(spark, scratch_dir))
            history._write(messages.keyed_events(new).select("part_id", "event_ts", "room", F.to_date("event_ts").alias("day")), scratch_dir, "events", run)
            assert collected(history.read_stays(spark, scratch_dir)) == before
        history.take_in(new, scratch_dir, run)
    for _ in range(2):
        full = stays.stays(events)
        assert collected(history.read_stays(spark, scratch_dir)) == collected(full)
        assert collected(history.read_daily_counts(spark, scratch_dir)) == collected(movement.daily_movement_counts(events))
        columns = ["part_id", "room", "day", "seconds"]
        assert collected(history.read_room_times(spark, scratch_dir).select(columns)) == collected(stays.room_time_per_day(full).select(columns))
        history.take_in(new, scratch_dir, run)  # the same messages again


@pytest.mark.parametrize("period", ["week", "month"])
def test_periods_merge_daily_sketches(spark, scratch_dir, rows, period):
    """More than a sketch keeps exactly: 5,000 people who come back on several days and in both months."""
    pick = random.Random(5)
    came = [(str(pick.randrange(5000)), START + dt.timedelta(seconds=pick.randrange(50 * 86400)), pick.choice(ROOMS)) for _ in range(20_000)]
    lags = [int(pick.expovariate(1 / 300)) for _ in came]
    arrival = F.timestamp_seconds(F.unix_seconds(F.to_timestamp(F.substring_index(F.substring_index(F.col("body").cast("string"), "\n", 3), "\n", -2), "yyyyMMdd\nHH:mm:ss")) + F.get(F.lit(lags), F.col("delivery_id").cast("int")))
    msgs = as_messages(spark, came).withColumn("ingest_ts", arrival).persist()
    for run, part in ((1, "delivery_id % 3 = 0"), (2, "delivery_id % 3 > 0"), (2, "delivery_id % 3 > 0")):  # the last is repeated
        periods.take_in(msgs.filter(part), scratch_dir, run)

    def first_day(ts):
        return day_of(ts).replace(day=1) if period == "month" else day_of(ts) - DAY * ts.weekday()

    people, late = defaultdict(list), defaultdict(list)
    for (person, ts, room), lag in zip(came, lags):
        people[room, first_day(ts)].append(person)
        late[first_day(ts + dt.timedelta(seconds=lag))].append(lag)
    got = {(r.room, r.first_day): r for r in periods.room_popularity(spark, scratch_dir, period).collect()}
    assert {k: r.entries for k, r in got.items()} == {k: len(v) for k, v in people.items()}
    assert all(got[k].visitors == pytest.approx(len(set(v)), rel=0.03) for k, v in people.items())
    tails = {r.first_day: r for r in periods.lag_tails(spark, scratch_dir, period).collect()}
    assert tails.keys() == late.keys()
    for day, found in late.items():
        r = tails[day]
        assert (r.messages, r.breaches, r.max_lag_s) == (len(found), sum(x >= 900 for x in found), max(found))
        for share, value in ((0.5, r.p50_s), (0.95, r.p95_s), (0.99, r.p99_s)):
            below, upto = (sum(x < value for x in found), sum(x <= value for x in found))
            assert below / len(found) - 0.01 <= share <= upto / len(found) + 0.01


def test_store_compaction(spark, scratch_dir):
    path, day = f"{scratch_dir}/counts", dt.date(2023, 3, 1)

    def batch(*counts):
        return spark.createDataFrame([(p, day, n) for p, n in counts], store.COUNTS)

    def current():
        return {r.part_id: r.move_count for r in store.read_compacted_counts(spark, path).collect()}

    assert current() == {}
    sink = live.compacting_sink(path, 2)
    sink(batch(("a", 1), ("b", 4)), 0)
    assert store.finished(spark, store.merged_path(path), "upto") == []
    sink(batch(("a", 3)), 1)
    assert store.finished(spark, store.merged_path(path), "upto") == [1] and current() == {"a": 3, "b": 4}
    opened = store.read_compacted_counts(spark, path).inputFiles()
    assert opened and all("batch_id=" not in f for f in opened)
    store.write_batch(batch(("a", 1), ("b", 4)), path, 0)  # replayed after its compaction
    sink(batch(("c", 2)), 2)
    # A compaction that stopped halfway has left files, but no mark that it finished.
    batch(("a", 99)).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{store.merged_path(path)}/upto=2")
    assert current() == {"a": 3, "b": 4, "c": 2}
    for _ in range(2):
        store.compact_counts(spark, path)
        assert current() == {"a": 3, "b": 4, "c": 2} and store.finished(spark, store.merged_path(path), "upto") == [1, 2]
