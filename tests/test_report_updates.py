"""Reports that are updated traveller by traveller."""

from __future__ import annotations

import glob
import os

import pytest

from aerolog.plans import reports as plans
from aerolog.sources import reports

ROWS = [("Anna", 1, 10.5), ("Anna", 1, 10.5), ("Bert", 2, 20.0), (None, 3, 1.0), ("Cleo", 4, None)]


def table(spark, rows):
    return spark.createDataFrame(rows, "person string, trip int, km double")


def stored(spark, root):
    return sorted(map(tuple, reports.read_report(spark, root).collect()), key=repr)


def written(root):
    """Rows files and when they were written."""
    return {f: os.stat(f).st_mtime_ns for f in glob.glob(f"{root}/rows/run=*/*.parquet")}


def test_only_changed_travellers_are_written(spark, scratch):
    assert reports.update_report(table(spark, ROWS), scratch) == 4
    assert stored(spark, scratch) == sorted(ROWS, key=repr)
    before = written(scratch)
    assert reports.update_report(table(spark, ROWS[::-1]), scratch) == 0 and written(scratch) == before
    # Anna loses a repeated row, Cleo vanishes, Dora is new.
    rows = [*ROWS[1:4], ("Dora", 5, 5.0)]
    assert reports.update_report(table(spark, rows), scratch) == 2
    assert stored(spark, scratch) == sorted(rows, key=repr)
    after = written(scratch)
    assert before.items() < after.items()
    new = spark.read.parquet(*(after.keys() - before.keys()))
    assert {r["person"] for r in new.collect()} == {"Anna", "Dora"}
    # Only a vanished traveller: nothing to write but the commit.
    assert reports.update_report(table(spark, rows[1:]), scratch) == 0 and written(scratch) == after
    assert stored(spark, scratch) == sorted(rows[1:], key=repr)


def test_a_stopped_run_leaves_the_old_report(spark, scratch, monkeypatch):
    with pytest.raises(FileNotFoundError):
        reports.read_report(spark, scratch)
    reports.update_report(table(spark, ROWS), scratch)
    new = [("Anna", 9, 9.0), *ROWS[2:]]

    def stop(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(reports, "_commit", stop)
        reports.update_report(table(spark, new), scratch)
    assert stored(spark, scratch) == sorted(ROWS, key=repr)
    # A commit that broke off while it was written has no closing file.
    os.makedirs(f"{scratch}/current/commit=2")
    assert stored(spark, scratch) == sorted(ROWS, key=repr)
    assert reports.update_report(table(spark, new), scratch) == 1
    assert stored(spark, scratch) == sorted(new, key=repr)


def test_empty_reports(spark, scratch):
    assert reports.update_report(table(spark, []), scratch) == 0 and stored(spark, scratch) == []
    reports.update_report(table(spark, ROWS), scratch)
    reports.update_report(table(spark, []), scratch)
    assert stored(spark, scratch) == []


def test_every_report_table_is_kept(spark, data_root, scratch):
    tables_dir = f"{data_root}/sf0.001"
    rows = plans.update_reports(spark, tables_dir, scratch).collect()
    assert {r["report"] for r in rows} == {
        "airports", "range_ring", "route_paths", "distance_histogram", "heading_rose", "top_trips",
        "top_trip_airports", "top_trip_paths"}
    assert [r["n_rows"] for r in rows if r["report"] == "range_ring"] == [72]
    before = written(f"{scratch}/*")
    assert sorted(plans.update_reports(spark, tables_dir, scratch).collect(), key=repr) == sorted(rows, key=repr)
    assert written(f"{scratch}/*") == before
