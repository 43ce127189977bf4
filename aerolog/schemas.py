"""Declared schemas of the four input tables and of the raw files behind them.

Every reader selects columns by name with these types, so a column added
upstream cannot shift positions and no job relies on schema inference.
"""

from pyspark.sql import types as T

AIRPORTS = T.StructType([
    T.StructField("iata", T.StringType()),
    T.StructField("icao", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("continent", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("lon", T.DoubleType()),
    T.StructField("elevation_ft", T.IntegerType()),
])

FLIGHT_LOG = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("trip", T.IntegerType()),
    T.StructField("leg", T.StringType()),
    T.StructField("flight_date", T.DateType()),
    T.StructField("flight_no", T.StringType()),
    T.StructField("dep", T.StringType()),
    T.StructField("arr", T.StringType()),
    T.StructField("carrier", T.StringType()),
    T.StructField("dur_h", T.IntegerType()),
    T.StructField("dur_min", T.IntegerType()),
    T.StructField("registration", T.StringType()),
    T.StructField("aircraft_type", T.StringType()),
])

TRACK_FILES = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("size_bytes", T.LongType()),
    T.StructField("modified_at", T.TimestampType()),
])

TRACK_FIXES = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("epoch_s", T.LongType()),
    T.StructField("utc", T.TimestampType()),
    T.StructField("callsign", T.StringType()),
    T.StructField("position", T.StringType()),
    T.StructField("altitude", T.IntegerType()),
    T.StructField("speed", T.IntegerType()),
    T.StructField("direction", T.IntegerType()),
])

TRACK_UPLOADS = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("content", T.StringType()),
])

# Columns of the raw track files, in file order.
TRACK_FILE_CSV = T.StructType([
    T.StructField("epoch_s", T.LongType()),
    T.StructField("utc", T.TimestampType()),
    T.StructField("callsign", T.StringType()),
    T.StructField("position", T.StringType()),
    T.StructField("altitude", T.IntegerType()),
    T.StructField("speed", T.IntegerType()),
    T.StructField("direction", T.IntegerType()),
])

# Output of the fix ingest: the parsed, moving fixes.
FIXES_OUT = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("epoch_s", T.LongType()),
    T.StructField("utc", T.TimestampType()),
    T.StructField("callsign", T.StringType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("lon", T.DoubleType()),
    T.StructField("altitude", T.IntegerType()),
    T.StructField("speed", T.IntegerType()),
    T.StructField("direction", T.IntegerType()),
])

# Quarantine of the fix ingest: raw fixes whose position cannot be read.
QUARANTINE_OUT = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("epoch_s", T.LongType()),
    T.StructField("utc", T.TimestampType()),
    T.StructField("callsign", T.StringType()),
    T.StructField("position", T.StringType()),
    T.StructField("altitude", T.IntegerType()),
    T.StructField("speed", T.IntegerType()),
    T.StructField("direction", T.IntegerType()),
    T.StructField("reason", T.StringType()),
])

# Lines of uploaded track files that cannot be read.
UPLOAD_QUARANTINE_OUT = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.StringType()),
    T.StructField("reason", T.StringType()),
])
