"""Track-fix ingest in batch and as a stream, on invented fixes and on the test tables."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from aerolog import schemas
from aerolog.operators import tracks as tr
from aerolog.plans import ingest, streaming_ingest
from aerolog.streaming import track_stream
from tests.conftest import duck_views
from tests.helpers import write_tables

T0 = dt.datetime(2020, 5, 1, 12, 0, 0)


def _fix(path, sec, position, speed):
    """One invented fix row."""
    return (path, 1588334400 + sec, T0 + dt.timedelta(seconds=sec), "TST123", position, 1000,
            speed, 90)


# Made-up catalog and fixes covering the ingest rules.
FILES = [("u/tripA001/Flight_AB123.csv", 100, T0), ("u/tripA001/notes.txt", 10, T0),
         ("u/tripA002/Flight_AB124.csv", 100, T0)]
FIXES = [
    _fix("u/tripA001/Flight_AB123.csv", 0, "48.1,16.5", 29),        # taxi: dropped
    _fix("u/tripA001/Flight_AB123.csv", 10, "48.2,16.6", 30),       # boundary: kept
    _fix("u/tripA001/Flight_AB123.csv", 10, "48.2,16.6", 30),       # exact repeat
    _fix("u/tripA001/Flight_AB123.csv", 20, "48.3;16.7", 200),      # bad separator
    _fix("u/tripA001/Flight_AB123.csv", 30, None, 5),               # missing, slow
    _fix("u/tripA001/Flight_AB123.csv", 40, "48.4,16.8", None),     # no speed: dropped
    _fix("u/tripA001/Flight_AB123.csv", 50, " 48.5 , 16.9 ", 250),  # spaces: readable
    _fix("u/tripA001/Flight_AB123.csv", 60, "1,2,3", 250),          # two commas
    _fix("u/tripA001/notes.txt", 0, "1.0,2.0", 300),                # not a CSV track
    _fix("u/tripA009/Flight_ZZ1.csv", 0, "1.0,2.0", 300),           # not listed
    _fix("u/tripA002/Flight_AB124.csv", 5, "-33.9,151.2", 400),
]


@pytest.fixture
def fix_tables(spark, scratch):
    files = spark.createDataFrame(FILES, schemas.TRACK_FILES)
    fixes = spark.createDataFrame(FIXES, schemas.TRACK_FIXES)
    return write_tables(spark, scratch + "/tables", track_files=files, track_fixes=fixes)


def test_batch_ingest_rules(spark, fix_tables, scratch):
    out = ingest.track_fixes_ingest(spark, fix_tables, scratch + "/out")
    rows = sorted((r["path"], r["epoch_s"] - 1588334400, r["lat"], r["lon"], r["speed"])
                  for r in out.collect())
    assert rows == [("u/tripA001/Flight_AB123.csv", 10, 48.2, 16.6, 30),
                    ("u/tripA001/Flight_AB123.csv", 50, 48.5, 16.9, 250),
                    ("u/tripA002/Flight_AB124.csv", 5, -33.9, 151.2, 400)]
    assert out.columns == ["path", "epoch_s", "utc", "callsign", "lat", "lon", "altitude",
                           "speed", "direction"]
    quarantine = ingest.quarantine_table(spark, scratch + "/out/fix_ingest")
    bad = sorted((r["epoch_s"] - 1588334400, r["reason"]) for r in quarantine.collect())
    assert bad == [(20, "unreadable position"), (30, "missing position"),
                   (60, "unreadable position")]


def test_stream_resumes_and_counts_repeats_once(spark, fix_tables, scratch):
    landing = scratch + "/landing"
    os.makedirs(landing)
    fixes = spark.createDataFrame(FIXES, schemas.TRACK_FIXES)
    paths = streaming_ingest.stream_paths(spark, scratch + "/stream")

    def catalog():
        return spark.read.parquet(fix_tables + "/track_files.parquet")

    def arrive(rows, name):
        """Write rows as one Parquet file and move it into the landing folder."""
        rows.coalesce(1).write.parquet(f"{scratch}/{name}")
        part = next(f for f in os.listdir(f"{scratch}/{name}") if f.endswith(".parquet"))
        os.rename(f"{scratch}/{name}/{part}", f"{landing}/{name}.parquet")

    # First arrival: part of the rows, in two files.
    arrive(spark.createDataFrame(FIXES[:6], schemas.TRACK_FIXES), "part1")
    arrive(spark.createDataFrame(FIXES[:3], schemas.TRACK_FIXES), "part2")

    def run():
        q = track_stream.start_track_fix_stream(spark, landing, catalog, paths,
                                                max_files_per_trigger=1)
        q.awaitTermination()
        assert q.exception() is None

    run()
    first = track_stream.read_fix_table(spark, paths.fixes).count()
    # Second arrival after a restart: everything again, so every row repeats.
    arrive(fixes, "part3")
    run()
    got = track_stream.read_fix_table(spark, paths.fixes)
    batch = ingest.track_fixes_ingest(spark, fix_tables, scratch + "/batch")
    assert first <= got.count() == batch.count() == 3
    assert got.exceptAll(batch).count() == 0 and batch.exceptAll(got).count() == 0
    quarantine = track_stream.read_quarantine_table(spark, paths.quarantine)
    assert quarantine.count() == 3


def test_replayed_batch_adds_nothing(spark, fix_tables, scratch):
    fixes = spark.createDataFrame(FIXES, schemas.TRACK_FIXES)
    catalog = spark.read.parquet(fix_tables + "/track_files.parquet")
    paths = streaming_ingest.stream_paths(spark, scratch + "/replay")
    track_stream.process_batch(spark, fixes, catalog, paths)
    track_stream.process_batch(spark, fixes, catalog, paths)
    assert track_stream.read_fix_table(spark, paths.fixes).count() == 3
    assert track_stream.read_quarantine_table(spark, paths.quarantine).count() == 3


def test_stream_shuffles_only_the_fixes_of_tracks_begun_earlier_twice(spark, fix_tables, scratch):
    catalog = spark.read.parquet(fix_tables + "/track_files.parquet")
    path, second = FILES[0][0], FILES[2][0]
    paths = streaming_ingest.stream_paths(spark, scratch + "/stream")

    def moved(rows):
        """Shuffles on the way of a batch's fixes into the table, and the new rows."""
        tagged = tr.tagged_fixes(spark.createDataFrame(rows, schemas.TRACK_FIXES), catalog)
        new = track_stream.new_rows(spark, tagged, paths.table)
        plan = new._jdf.queryExecution().executedPlan().toString()
        return plan.count("Exchange rangepartitioning"), plan.count("Exchange hashpartitioning"), new.count()

    first = [f for f in FIXES if f[0] == path]
    track_stream.process_batch(spark, spark.createDataFrame(first, schemas.TRACK_FIXES), catalog, paths)
    stored = track_stream.read_fix_table(spark, paths.fixes).count()
    assert stored > 0
    other = [(second, *f[1:]) for f in first]
    assert moved(other + other)[:2] == (1, 0)
    # With a repeat of the first track, its fixes alone are compared, and none is new.
    assert moved(other + first)[2] == moved(other)[2] >= stored


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_batch_ingest_matches_reference_sql(spark, data_root, scratch, folder):
    tables_dir = f"{data_root}/{folder}"
    got = ingest.track_fixes_ingest(spark, tables_dir, scratch + "/out")
    expected = duck_views(tables_dir).sql(ingest.MOVING_FIXES_SQL).fetchall()
    assert got.count() == len(expected)
    want = {(r[0], r[1], round(r[4], 6), round(r[5], 6), r[7]) for r in expected}
    have = {(r["path"], r["epoch_s"], round(r["lat"], 6), round(r["lon"], 6), r["speed"])
            for r in got.collect()}
    assert have == want


def test_ingest_plan_prunes_and_pushes_speed_filter(spark, data_root):
    from aerolog.sources import tables
    tables_dir = f"{data_root}/sf0.001"
    raw = tables.track_fixes_table(spark, tables_dir)
    catalog = tr.csv_catalog(tables.track_files_table(spark, tables_dir))
    fixes, _ = ingest.readable_moving_fixes(raw, catalog)
    plan = fixes._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(speed,30)" in plan
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan


def test_fix_ingest_scans_fixes_once_and_writes_both_destinations(spark, data_root, scratch):
    from aerolog.sources import tables
    tables_dir = f"{data_root}/sf0.001"
    raw = tables.track_fixes_table(spark, tables_dir)
    catalog = tr.csv_catalog(tables.track_files_table(spark, tables_dir))
    plan = tr.routed_fixes(raw, catalog)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("track_fixes.parquet") == 1
    ingest.track_fixes_ingest(spark, tables_dir, scratch + "/out")
    folders = sorted(f for f in os.listdir(scratch + "/out/fix_ingest") if f.startswith("table="))
    assert folders == ["table=fixes", "table=quarantine"]


def test_trip_tracks_moves_no_fix_for_the_join(spark, data_root):
    from aerolog.plans import flight_tables
    plan = flight_tables.trip_tracks(spark, f"{data_root}/sf0.001")._jdf.queryExecution() \
        .executedPlan().toString()
    # The owner table is the broadcast side, and no path-parsing predicate of
    # the listing is evaluated on the fix rows.
    fix_scan = next(line for line in plan.splitlines() if "track_fixes.parquet" in line)
    assert "regexp_extract" not in fix_scan
    assert "BroadcastHashJoin [path" in plan and "BuildRight" in plan


def test_stream_reads_a_table_kept_as_a_folder_of_parts(spark, data_root, scratch):
    tables_dir = f"{data_root}/sf0.001"
    folder = scratch + "/tables"
    for name in ("track_files", "track_fixes"):
        spark.read.parquet(f"{tables_dir}/{name}.parquet").repartition(3) \
            .write.parquet(f"{folder}/{name}.parquet")
    assert streaming_ingest.fix_source(spark, folder)[1] is None
    assert streaming_ingest.fix_source(spark, tables_dir)[1] == "track_fixes*.parquet"
    got = streaming_ingest.track_fixes_stream_ingest(spark, folder, scratch + "/stream")
    want = ingest.track_fixes_ingest(spark, tables_dir, scratch + "/batch")
    assert got.count() == want.count() > 0
    assert got.exceptAll(want).count() == 0


def test_track_summary_shuffles_fixes_once_by_path(spark, data_root):
    from aerolog.plans import flight_tables
    plan = flight_tables.track_summary(spark, f"{data_root}/sf0.001")._jdf.queryExecution() \
        .executedPlan().toString()
    exchanges = [line for line in plan.splitlines()
                 if "Exchange hashpartitioning" in line or "Exchange rangepartitioning" in line]
    assert len(exchanges) == 1 and "hashpartitioning(path" in exchanges[0]


def test_destination_without_rows_reads_as_empty_table(spark, scratch):
    # Only readable positions: the quarantine receives nothing and has no folder.
    readable = [f for f in FIXES if f[4] is not None and f[4].count(",") == 1
                and ";" not in f[4]]
    tables_dir = write_tables(spark, scratch + "/tables",
                              track_files=spark.createDataFrame(FILES, schemas.TRACK_FILES),
                              track_fixes=spark.createDataFrame(readable, schemas.TRACK_FIXES))
    fixes = ingest.track_fixes_ingest(spark, tables_dir, scratch + "/out")
    assert fixes.count() == 3
    quarantine = ingest.quarantine_table(spark, scratch + "/out/fix_ingest")
    assert quarantine.count() == 0 and quarantine.columns == tr.QUARANTINE_COLUMNS
