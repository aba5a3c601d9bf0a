"""Alert delivery, alert surges, folder loading and the whole system on made-up rows, worked out by hand."""

from __future__ import annotations

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq
from roomflow.plans import batch, streams
from roomflow.sources import csv_folder
from roomflow.sources.csv_folder import load_csv_folder

from conftest import assert_same_rows

BINDINGS = "binding_id long, subscriber string, binding_key string, bound_ts timestamp"


def at(day: int, hour: int = 0) -> dt.datetime:
    return dt.datetime(2023, 5, day, hour, tzinfo=dt.timezone.utc)


def plain(row):
    return tuple(v.replace(tzinfo=None) if isinstance(v, dt.datetime) else v for v in row)


def naive(df):
    """Rows with timestamps as UTC text, whatever the zone of the Python process."""
    times = [name for name, kind in df.dtypes if kind == "timestamp"]
    for row in df.withColumns({c: df[c].cast("string") for c in times}).collect():
        yield tuple(
            dt.datetime.fromisoformat(v) if name in times and v is not None else v for name, v in row.asDict().items()
        )


def write(folder: str, name: str, text: str) -> None:
    with open(os.path.join(folder, name), "w", newline="") as f:
        f.write(text)


def test_folder_is_loaded_once_per_file(spark, scratch_dir):
    folder, out = os.path.join(scratch_dir, "in"), os.path.join(scratch_dir, "out")
    os.mkdir(folder)
    assert load_csv_folder(spark, folder, out).count() == 0
    # made-up exports: an empty header, a carriage return inside a line, an open quote, repeated lines
    write(folder, "a b+c%20.csv", "\n\n1,20230501,8:00:00,hall\n1,20230501,8:00:00,hall\n1,20230502,9:00:00,x\ry\n")
    write(folder, "header.csv", "part_id,ts_date,ts_time,room\n")
    write(folder, "bad.csv", 'h\n1,20230501,8:00:00,"hall\n"\n2,soon,8:00:00,hall')
    first = [
        ("a b+c%20.csv", 3, 0, plain([at(1, 8)])[0], plain([at(2, 9)])[0]),
        ("header.csv", 0, 0, None, None),
        ("bad.csv", 1, 2, None, None),
    ]
    assert_same_rows(naive(load_csv_folder(spark, folder, out)), first)
    assert_same_rows(naive(load_csv_folder(spark, folder, out)), first)
    write(folder, "later.csv", "h\n3,20230503,1:00:00,hall\n")
    later = ("later.csv", 1, 0, plain([at(3, 1)])[0], plain([at(3, 1)])[0])
    assert_same_rows(naive(load_csv_folder(spark, folder, out)), [*first, later])
    assert spark.read.parquet(f"{out}/readings").count() == 5
    assert {r.issue for r in spark.read.parquet(f"{out}/quarantine").collect()} == {"bad_quoting"}


def land(folder: str, part: str, first_id: int, lines: list[str]) -> None:
    os.makedirs(os.path.join(folder, part))
    columns = {
        "line_id": pa.array(range(first_id, first_id + len(lines)), pa.int64()),
        "file_name": [f"{part}.csv"] * len(lines),
        "line_no": pa.array(range(1, len(lines) + 1), pa.int32()),
        "line": lines,
    }
    pq.write_table(pa.table(columns), os.path.join(folder, part, "reading_lines.parquet"))


def test_new_files_are_looked_up_many_at_a_time(spark, scratch_dir, monkeypatch):
    folder = os.path.join(scratch_dir, "exports")
    os.makedirs(folder)
    for i in range(200):  # exports made up for the test
        with open(os.path.join(folder, f"{i}.csv"), "w") as f:
            f.write("id,date,time,room\np.1,20230501,10:00:00,hall\n")
    usual = spark.conf.get(csv_folder.LOOK_UP_TASKS)
    during = []
    load = csv_folder._load_batch
    monkeypatch.setattr(csv_folder, "_load_batch", lambda batch, *rest: (during.append(int(spark.conf.get(csv_folder.LOOK_UP_TASKS))), load(batch, *rest)))
    assert load_csv_folder(spark, folder, os.path.join(scratch_dir, "loaded")).count() == 200
    assert during == [4 * spark.sparkContext.defaultParallelism] and spark.conf.get(csv_folder.LOOK_UP_TASKS) == usual


def test_whole_system_continues_after_a_stop(spark, scratch_dir):
    folder, out = os.path.join(scratch_dir, "in"), os.path.join(scratch_dir, "out")
    land(folder, "one", 0, ["h", "a.1,20230501,8:00:00,hall", "a.1,20230501,9:00:00,bath", "b.2,20230501,9:00:00,bath", "bad"])
    bindings = [(1, "ann", "a.*", at(9)), (2, "ann", "#", at(9)), (3, "bob", "b.2", at(9)), (4, "eve", "c.#", at(9))]
    table = pa.table({
        "binding_id": pa.array([b[0] for b in bindings], pa.int64()),
        "subscriber": [b[1] for b in bindings],
        "binding_key": [b[2] for b in bindings],
        "bound_ts": pa.array([b[3] for b in bindings], pa.timestamp("us", "UTC")),
    })
    pq.write_table(table, os.path.join(folder, "topic_bindings.parquet"))

    def told(who, part_id, count):
        text = f"Person {part_id} moved {count} times between the rooms on the day of 2023-05-01"
        return who, part_id, dt.date(2023, 5, 1), text

    rest = [told("ann", "b.2", 1), told("bob", "b.2", 1)]
    assert_same_rows(streams.sensor_to_subscriber(spark, folder, out).collect(), [told("ann", "a.1", 2), *rest])
    land(folder, "two", 5, ["h", "a.1,20230501,8:00:00,hall"])
    assert_same_rows(streams.sensor_to_subscriber(spark, folder, out).collect(), [told("ann", "a.1", 3), *rest])


def test_sentences_carry_the_counts_of_the_exports(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    told = streams.sensor_to_subscriber(spark, folder)
    counts = {(r.part_id, r.day): r.move_count for r in batch.csv_daily_counts(spark, folder).collect()}
    rows = told.collect()
    assert rows and all(f" moved {counts[r.part_id, r.day]} times " in r.message_text for r in rows)
