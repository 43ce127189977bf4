"""Uploaded track files: fixes, repeats and the lines kept for repair."""

from __future__ import annotations

import os

import pytest

from aerolog import schemas
from aerolog.operators import uploads
from aerolog.plans import ingest
from aerolog.sources import files
from tests.conftest import duck_views
from tests.helpers import write_tables

# Made-up files: (path, text). The second second of minute 0 is Unix time 1588334401.
LINES = [
    uploads.HEADER,
    '1588334401,2020-05-01T12:00:01Z,TST123,"48.1,16.5",0,29,90',         # taxiing
    '1588334402,2020-05-01T12:00:02Z,TST123,"48.2,-16.6",100,30,91',
    '1588334402,2020-05-01T12:00:02Z,TST123,"48.2,-16.6",100,30,91',      # repeated
    "",
    '1588334403,2020-05-01T12:00:03Z,TST123,"48.3;16.7",100,5,91',        # unreadable, slow
    '1588334403,2020-05-01T12:00:03Z,TST123,"48.3;16.7",100,5,91',
    '1588334404,2020-05-01T12:00:04Z,TST123,,100,200,91',
    '1588334405,2020-05-01T12:00:05Z,TST123,"48.5,16.9",,300,',           # nothing where allowed
    '1588334406,2020-05-01T12:00:06Z,TST123,"48.5,16.9",100,,92',
    '1588334407,2020-13-01T12:00:07Z,TST123,"48.5,16.9",100,300,92',      # no such month
    "   ",
    "free text",
    '1588334402,2020-05-01T12:00:02Z,TST123,"48.2,-16.6",100,3',          # broken off
]
FIXES = [(1588334402, "TST123", 48.2, -16.6, 100, 30, 91), (1588334405, "TST123", 48.5, 16.9, None, 300, None)]
UNREADABLE = [(6, "unreadable position"), (8, "unreadable position"), (11, "unreadable time"),
              (13, "unreadable fields"), (14, "unreadable fields")]


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
@pytest.mark.parametrize("closed", [True, False])
def test_every_line_is_a_fix_or_kept_for_repair(spark, scratch, line_end, closed):
    text = line_end.join(LINES) + line_end * closed
    rows = [("a/tripA001/Flight_AB1.csv", text), ("a/tripA001/Flight_AB2.csv", uploads.HEADER + line_end),
            ("a/tripA001/Flight_AB3.csv", ""), ("a/tripA001/notes.txt", text)]
    folder = write_tables(spark, scratch + "/tables",
                          track_uploads=spark.createDataFrame(rows, schemas.TRACK_UPLOADS))
    got = ingest.track_uploads_ingest(spark, folder, scratch + "/out")
    assert got.schema.simpleString() == schemas.FIXES_OUT.simpleString()
    assert sorted(tuple(r)[1:2] + tuple(r)[3:] for r in got.collect()) == FIXES
    assert {r["utc"].isoformat()[:19] for r in got.collect()} == {"2020-05-01T12:00:02", "2020-05-01T12:00:05"}
    kept = ingest.upload_quarantine(spark, scratch + "/out/upload_ingest").collect()
    assert sorted((r["line_no"], r["line"]) for r in kept) == [(n, LINES[n - 1]) for n, _ in UNREADABLE]


def test_reasons_tell_positions_from_other_faults(spark):
    rows = spark.createDataFrame([("a/tripA001/x.csv", "\n".join(LINES))], schemas.TRACK_UPLOADS)
    kept = uploads.routed_lines(rows).filter("line is not null").collect()
    assert sorted((r["line_no"], r["reason"]) for r in kept) == UNREADABLE


def test_of_lines_with_one_time_the_first_counts(spark):
    line = '1588334402,2020-05-01T12:00:02Z,TST123,"48.2,16.6",100,{},91'
    rows = spark.createDataFrame([("x.csv", "\n".join(map(line.format, (20, 40)))),
                                  ("y.csv", "\n".join(map(line.format, (50, 40))))], schemas.TRACK_UPLOADS)
    assert [(r["path"], r["speed"]) for r in uploads.routed_lines(rows).collect()] == [("y.csv", 50)]


def test_reading_moves_no_line(spark, data_root):
    rows = spark.read.parquet(f"{data_root}/sf0.001/track_uploads.parquet")
    plan = uploads.routed_lines(rows)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "Python" not in plan


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_uploads_match_reference_sql(spark, data_root, scratch, folder):
    got = ingest.track_uploads_ingest(spark, f"{data_root}/{folder}", scratch)
    expected = duck_views(f"{data_root}/{folder}").sql(ingest.UPLOADED_FIXES_SQL).fetchall()
    have = [tuple(r)[:2] + tuple(r)[3:] for r in got.collect()]
    assert sorted(have, key=repr) == sorted((r[:2] + r[3:] for r in expected), key=repr) and have


def test_upload_folders_read_like_the_table(spark, scratch):
    for path, text in (("up/tripA001/Flight_AB1.csv", "\r\n".join(LINES)), ("up/my notes.txt", "a\nb")):
        os.makedirs(os.path.dirname(f"{scratch}/a +b%/{path}"), exist_ok=True)
        with open(f"{scratch}/a +b%/{path}", "w", encoding="utf-8", newline="") as file:
            file.write(text)
    rows = files.read_uploads(spark, f"{scratch}/a +b%")
    assert dict(map(tuple, rows.collect())) == {
        "up/tripA001/Flight_AB1.csv": "\r\n".join(LINES), "up/my notes.txt": "a\nb"}
    assert uploads.routed_lines(rows).filter("line is null").count() == len(FIXES)
