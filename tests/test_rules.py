"""Flight-number keys and compass sectors against plain Python statements of the rules."""

from __future__ import annotations

import math

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from aerolog.functions import text
from aerolog.operators.distributions import COMPASS_SECTORS, compass_sector

PREFIX = st.text(alphabet="ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789", min_size=2, max_size=2)
DIGITS = st.text(alphabet="0123456789", min_size=1, max_size=6)


def _key(raw: str, strip_zeros: bool) -> str:
    prefix, rest = raw[:2], raw[2:]
    if strip_zeros:
        rest = rest.lstrip("0") or "0"
    return prefix + rest.rjust(4)


@settings(max_examples=1, deadline=None)
@given(st.lists(st.tuples(PREFIX, DIGITS), min_size=200, max_size=200))
def test_flight_number_key_matches_the_rule(spark, pairs):
    raws = [p + d for p, d in pairs]
    df = spark.createDataFrame([(r,) for r in raws], "x string")
    rows = df.select(text.normalize_flight_number(F.col("x")).alias("k"),
                     text.normalize_flight_number(F.col("x"), strip_zeros=True).alias("z")) \
        .collect()
    for raw, row in zip(raws, rows):
        assert row["k"] == _key(raw, False)
        assert row["z"] == _key(raw, True)


def _sector(bearing: float) -> str:
    # Sectors of 45 degrees centred on N, NE, ...; each closed on its clockwise end.
    shifted = (bearing + 22.5) % 360.0
    return COMPASS_SECTORS[(math.ceil(shifted / 45.0) - 1) % 8]


@settings(max_examples=1, deadline=None)
@given(st.lists(st.floats(min_value=-180, max_value=180), min_size=200, max_size=200))
def test_compass_sector_matches_the_rule(spark, bearings):
    # Include every sector edge exactly.
    bearings = bearings + [-180.0, -157.5, -22.5, 0.0, 22.5, 67.5, 157.5, 180.0]
    df = spark.createDataFrame([(b,) for b in bearings], "bearing_deg double")
    labels = F.array(*[F.lit(s) for s in COMPASS_SECTORS])
    got = [r[0] for r in df.select(F.get(labels, compass_sector("bearing_deg"))).collect()]
    assert got == [_sector(b) for b in bearings]
    assert _sector(22.5) == "N" and _sector(-22.5) == "NW"
