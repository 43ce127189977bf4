"""Jobs without geodesy against their reference SQL on the test tables."""

from __future__ import annotations

import datetime as dt
import math

import pytest

from aerolog.plans import flight_tables, ingest
from tests.conftest import duck_views


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def _rows(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


CASES = [
    ("airports", ingest.airports_ingest, ingest.AIRPORT_DIMENSION_SQL),
    ("track_file_keys", flight_tables.track_file_keys, flight_tables.TRACK_FILE_KEYS_SQL),
    ("merged_flights", flight_tables.merged_flights_flat, flight_tables.MERGED_FLIGHTS_SQL),
    ("flight_tracks", flight_tables.flight_tracks, flight_tables.FLIGHT_TRACKS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_equals_reference_sql(spark, data_root, folder, name, job, sql):
    tables_dir = f"{data_root}/{folder}"
    got = _rows(job(spark, tables_dir).collect())
    want = _rows(duck_views(tables_dir).sql(sql).fetchall())
    assert len(got) == len(want)
    assert got == want
