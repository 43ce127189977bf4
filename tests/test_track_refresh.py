"""Track listings compared, and the fix table kept up to date with them."""

from __future__ import annotations

import datetime as dt

from aerolog import schemas
from aerolog.operators import tracks as tr
from aerolog.plans import ingest
from aerolog.sources import reports
from tests.helpers import write_tables

T0 = dt.datetime(2020, 5, 1, 12, 0, 0)


def listing(spark, **sizes):
    """Made-up files with their sizes; the second number is the minute of their last change."""
    return spark.createDataFrame([(f"u/tripA001/{name}.csv", size, T0 + dt.timedelta(minutes=minute))
                                  for name, (size, minute) in sizes.items()], schemas.TRACK_FILES)


def fixes(spark, **heights):
    return spark.createDataFrame([(f"u/tripA001/{name}.csv", 1588334400 + i, T0, "T1", "48.1,16.5", height, 90, 1)
                                  for name, height in heights.items() for i in range(3)], schemas.TRACK_FIXES)


def test_listings_tell_new_changed_and_vanished_files_apart(spark):
    before = listing(spark, same=(5, 0), bigger=(5, 0), later=(5, 0), gone=(7, 0))
    now = listing(spark, same=(5, 0), bigger=(6, 0), later=(5, 1), fresh=(1, 0))
    found = {r["path"][11:-4]: (r["change"], r["size_bytes"]) for r in tr.listing_changes(before, now).collect()}
    assert found == {"same": ("unchanged", 5), "bigger": ("changed", 6), "later": ("changed", 5),
                     "fresh": ("new", 1), "gone": ("vanished", 7)}


def test_a_changed_track_is_read_again_once(spark, scratch, monkeypatch):
    read = []
    update = reports.update_rows
    monkeypatch.setattr(reports, "update_rows", lambda *args: read.append(update(*args)))
    root = scratch + "/fixes"

    def refresh(number, files, rows):
        folder = write_tables(spark, f"{scratch}/{number}", track_files=files, track_fixes=rows)
        found = ingest.track_fixes_refresh(spark, folder, root).collect()
        return sorted({(r["path"][11:-4], r["altitude"]) for r in found}), len(found), read[-1]

    first = listing(spark, a=(5, 0), b=(5, 0), c=(5, 0))
    assert refresh(1, first, fixes(spark, a=1, b=1, c=1, unlisted=1)) == ([("a", 1), ("b", 1), ("c", 1)], 9, 3)
    # What an unchanged listing says about a and c holds, whatever their rows are now.
    second = listing(spark, a=(5, 0), b=(6, 2), d=(5, 0))
    rows = fixes(spark, a=2, b=2, c=2, d=2)
    assert refresh(2, second, rows) == ([("a", 1), ("b", 2), ("d", 2)], 9, 2)
    assert refresh(3, second, rows) == ([("a", 1), ("b", 2), ("d", 2)], 9, 0)


def test_a_first_refresh_equals_the_full_ingest(spark, data_root, scratch):
    tables_dir = f"{data_root}/sf0.001"
    found = ingest.track_fixes_refresh(spark, tables_dir, scratch + "/a")
    whole = ingest.track_fixes_ingest(spark, tables_dir, scratch + "/b")
    assert found.count() == whole.count() > 0 and found.exceptAll(whole).count() == 0
