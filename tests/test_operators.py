"""Operators on small rows built here, including odd ones, checked against
hand-worked results and plain-Python brute force."""

from __future__ import annotations

import datetime as dt
import itertools
import random

from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType, StringType, TimestampType

from roomflow.operators import messages, movement, notifications, stays
from roomflow.plans import batch, history, sizing
from roomflow.functions.topics import matches_pattern, matches_pattern_col
from roomflow.schemas import ROOM_MESSAGES

UTC = dt.timezone.utc
INGEST = dt.datetime(2023, 3, 6, tzinfo=UTC)


def frame(spark, bodies):
    rows = [(i, "sensor", b, ing, False) for i, (b, ing) in enumerate(bodies)]
    return spark.createDataFrame(rows, ROOM_MESSAGES)


def test_parse_and_classify_odd_bodies(spark):
    # Made-up message bodies covering each validation rule.
    cases = [
        (b"100123\n20230301\n7:5:3\nKitchen", INGEST, None, None, dt.datetime(2023, 3, 1, 7, 5, 3)),
        (b"100123\n20230301\n07:05:03\nKitchen\n\n\n", INGEST, None, None, dt.datetime(2023, 3, 1, 7, 5, 3)),
        (b"\xff\n20230301\n1:1:1\nKitchen", INGEST, "bad_encoding", None, None),
        (b"", INGEST, "too_few_fields", None, None),
        (b"a\nb\nc", INGEST, "too_few_fields", None, None),
        (b"p\n20230230\n1:1:1\nKitchen", INGEST, "bad_timestamp", None, None),
        (b"p\n20230301\n24:00:00\nKitchen", INGEST, "bad_timestamp", None, None),
        (b"p\n2023031\n1:1:1\nKitchen", INGEST, "bad_timestamp", None, None),
        (b"p\n20230301\n1:1:1 \nKitchen", INGEST, "bad_timestamp", None, None),
        (b"p\n20230301\n1:1:1\nKitchen\nextra", INGEST, "extra_fields", None, dt.datetime(2023, 3, 1, 1, 1, 1)),
        (b"p\n20230308\n0:0:0\nKitchen", INGEST, None, "future", dt.datetime(2023, 3, 8)),
        (b"p\n20230307\n0:0:0\nKitchen", INGEST, None, None, dt.datetime(2023, 3, 7)),
        (b"p\n20200609\n0:0:0\nKitchen", INGEST, None, None, dt.datetime(2020, 6, 9)),
        (b"p\n20200608\n23:59:59\nKitchen", INGEST, None, "past", dt.datetime(2020, 6, 8, 23, 59, 59)),
        (b"p\n19990101\n0:0:0\nKitchen", None, None, None, dt.datetime(1999, 1, 1)),
    ]
    df = frame(spark, [(c[0], c[1]) for c in cases])
    got = messages.classify_messages(messages.parse_messages(df)).orderBy("delivery_id").collect()
    for row, (_, _, issue, skew, ts) in zip(got, cases):
        assert row.issue == issue, row
        assert row.skew == skew, row
        assert row.event_ts == ts, row
        assert row.accepted == ((issue in (None, "extra_fields")) and skew is None), row
    assert got[1].room == "Kitchen" and got[1].n_fields == 4
    assert got[3].n_fields == 1 and got[3].part_id == ""
    assert got[2].n_fields is None and got[2].part_id is None


def test_deliveries_are_spread_by_their_number(spark, monkeypatch):
    # Made-up messages; every third one has landed twice.
    bodies = [(b"100123\n20230301\n1:0:%d\nKitchen" % (i % 60), INGEST) for i in range(900)]
    once = frame(spark, bodies)
    landed = once.union(once.filter("delivery_id % 3 = 0"))
    monkeypatch.setattr(sizing, "TASK_ROWS", 50)
    events = messages.keyed_events(landed)
    in_task = events.groupBy(F.spark_partition_id()).count().collect()
    assert sum(r["count"] for r in in_task) == 900
    assert max(r["count"] for r in in_task) <= 100, "a task holds more rows when there are more messages"


def test_exact_text_and_copies(spark):
    # Made-up bodies: three different people by exact text, and one copy.
    bodies = [b"0100123\n20230301\n1:0:0\nKitchen", b"100123\n20230301\n1:0:0\nKitchen",
              b" 100123\n20230301\n1:0:0\nKitchen", b"\n20230301\n1:0:0\nKitchen"]
    rows = [(i, "s", b, INGEST, False) for i, b in enumerate(bodies)] + [(1, "s", bodies[1], INGEST, False)]
    df = spark.createDataFrame(rows, ROOM_MESSAGES)
    counts = movement.daily_movement_counts(messages.keyed_events(df)).collect()
    assert sorted((r.part_id, r.move_count) for r in counts) == [
        ("", 1), (" 100123", 1), ("0100123", 1), ("100123", 1)
    ]


def brute_topic_match(key: str, pattern: str) -> bool:
    words, pats = key.split("."), pattern.split(".")

    def go(i, j):
        if j == len(pats):
            return i == len(words)
        if pats[j] == "#":
            return any(go(k, j + 1) for k in range(i, len(words) + 1))
        if i == len(words):
            return False
        return (pats[j] == "*" or pats[j] == words[i]) and go(i + 1, j + 1)

    return go(0, 0)


def test_topic_patterns_match_brute_force(spark):
    alphabet = ["a", "b", "", "a+b", "x(y"]
    keys = sorted({".".join(p) for n in range(1, 4) for p in itertools.product(alphabet, repeat=n)})
    pats_alpha = ["a", "*", "#", "", "a+b"]
    patterns = sorted({".".join(p) for n in range(1, 4) for p in itertools.product(pats_alpha, repeat=n)})
    random.Random(7).shuffle(patterns)
    patterns = patterns[:40] + ["#", "*", "#.#", "a.#.b"]
    df = spark.createDataFrame([(k, p) for k in keys for p in patterns], "key string, pattern string")
    got = df.select("key", "pattern", matches_pattern_col(F.col("key"), F.col("pattern")).alias("m")).collect()
    for r in got:
        assert r.m == brute_topic_match(r.key, r.pattern), (r.key, r.pattern)
    for p in ["a.*", "#.a", "a+b", "*.#"]:
        literal = {r.key for r in df.select("key").distinct().filter(matches_pattern(F.col("key"), p)).collect()}
        assert literal == {k for k in keys if brute_topic_match(k, p)}, p


def test_notification_round_trip(spark):
    counts = spark.createDataFrame(
        [("100123", dt.date(2023, 3, 5), 7), ("a,b", dt.date(1999, 12, 31), 1), ("", dt.date(2023, 1, 1), 10**12)],
        "part_id string, day date, move_count bigint",
    )
    encoded = notifications.encode_notifications(counts).withColumn("notice_id", F.monotonically_increasing_id())
    decoded = notifications.decode_notifications(encoded).collect()
    assert sorted((r.part_id, r.day, r.move_count) for r in decoded) == sorted(map(tuple, counts.collect()))
    assert notifications.log_lines(counts.limit(1)).first().line == "On 5/3/23, person 100123 moved 7 times"


def brute_stays(events):
    out = []
    for person, group in itertools.groupby(sorted(events), key=lambda e: e[0]):
        evs = list(group)
        runs = []
        for _, ts, room in evs:
            if not runs or runs[-1][1] != room:
                runs.append([ts, room])
        for i, (ts, room) in enumerate(runs):
            left = runs[i + 1][0] if i + 1 < len(runs) else None
            out.append((person, room, ts, left))
    return sorted(out)


def test_stays_match_brute_force_across_buckets(spark):
    rnd = random.Random(11)
    rooms = ["Kitchen", "Bedroom", "kitchen", "Bath"]
    base = dt.datetime(2023, 3, 1, tzinfo=UTC)
    events = []
    for person in ["p1", "p2", "p3"]:
        for _ in range(60):
            ts = base + dt.timedelta(seconds=rnd.randrange(0, 3 * 86400))
            events.append((person, ts.replace(tzinfo=None), rnd.choice(rooms)))
    events += [events[0], events[1]]  # exact repeats
    schema = StructType([StructField("part_id", StringType()), StructField("event_ts", TimestampType()),
                         StructField("room", StringType())])
    df = spark.createDataFrame([(p, t.replace(tzinfo=UTC), r) for p, t, r in events], schema)
    expected = brute_stays(events)
    for bucket_rows in (3, 1_000_000):
        got = stays.stays(df, bucket_rows).collect()
        assert sorted((r.part_id, r.room, r.entered_at, r.left_at) for r in got) == expected


def test_rank_correlation_matches_pandas(spark):
    import pandas as pd

    from roomflow.operators import profile

    rnd = random.Random(5)
    rows = [(rnd.randrange(0, 40), rnd.randrange(0, 15) + 0.5 * rnd.random()) for _ in range(500)]
    rows += [(None, 1.0), (3, None)]
    df = spark.createDataFrame(rows, "a long, b double").repartition(5)
    got = profile.profile_rank_correlations(df, "a", "b").first().r
    clean = pd.DataFrame([r for r in rows if None not in r], columns=["a", "b"])
    spearman = clean["a"].rank(method="average").corr(clean["b"].rank(method="average"))
    assert abs(got - spearman) < 1e-9
    values = df.select("a").dropna()
    ranks = {r.a: r.a_rank for r in profile.average_ranks(values, "a").collect()}
    plain = values.toPandas()["a"]
    assert all(abs(ranks[v] - rk) < 1e-9 for v, rk in zip(plain, plain.rank(method="average")))


def test_csv_lines_fields_and_issues(spark):
    from roomflow.sources import csv_lines

    # Made-up export lines: a header, good lines with quoting and empty
    # fields, and bad lines of each kind.
    lines = [
        (1, "f.csv", 1, "customer_id,date,time,room"),
        (2, "f.csv", 2, "100123,20230301,8:00:00,Kitchen"),
        (3, "f.csv", 3, ',20230301,8:00:00,"Living, room"'),
        (4, "f.csv", 4, '"",20230301,8:00:00,"say ""hi"""'),
        (5, "f.csv", 5, ""),
        (6, "f.csv", 6, "a,b,c"),
        (7, "f.csv", 7, ',,,,'),
        (8, "f.csv", 8, 'a,b"c,d,e'),
        (9, "f.csv", 9, '"unclosed,b,c,d'),
        (10, "f.csv", 10, ',"x,y",,'),
    ]
    df = spark.createDataFrame(lines, "line_id long, file_name string, line_no int, line string")
    good = {r.line_id: tuple(r)[1:] for r in csv_lines.read_readings(df).collect()}
    assert good == {
        2: ("100123", "20230301", "8:00:00", "Kitchen"),
        3: (None, "20230301", "8:00:00", "Living, room"),
        4: ("", "20230301", "8:00:00", 'say "hi"'),
        10: (None, "x,y", None, None),
    }
    issues = {r.line_id: (r.issue, r.n_fields) for r in csv_lines.line_issues(df).collect()}
    assert issues == {
        6: ("wrong_field_count", 3),
        7: ("wrong_field_count", 5),
        8: ("bad_quoting", None),
        9: ("bad_quoting", None),
    }


def test_more_events_are_spread_over_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(sizing, "TASK_ROWS", 10)
    events = spark.range(1000).select(
        (F.col("id") % 7).cast("string").alias("part_id"), F.timestamp_seconds(F.col("id") * 3600).alias("event_ts"), F.lit("hall").alias("room")
    )
    assert stays.bucketed(events).rdd.getNumPartitions() == 100


def test_more_rooms_a_day_are_spread_over_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(sizing, "TASK_ROWS", 10)
    events = spark.range(1000).select(
        (F.col("id") % 7).cast("string").alias("part_id"),
        F.timestamp_seconds(F.col("id") * 60).alias("event_ts"),
        F.col("id").cast("string").alias("room"),
        F.to_date(F.timestamp_seconds(F.col("id") * 60)).alias("day"),
    )
    days = history._day_rows(events)
    assert days.rdd.getNumPartitions() == 100
    assert days.count() == 7


def test_a_message_is_split_once(spark):
    plan = messages.accepted_rows(frame(spark, [(b"p\n20230301\n1:1:1\nhall", INGEST)]))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("split(") == 1


def test_missed_visits_read_the_messages_once(spark, data_root):
    files = batch.missed_visit_alerts(spark, f"{data_root}/sf0.001").inputFiles()
    assert files and not any("room_messages.parquet" in f for f in files)
