"""String expressions for codes, names, flight numbers and file paths."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Log files of the current set: "<prefix>_<name>_2.dat". Older drafts end in
# another digit and are ignored.
CURRENT_LOG_PATTERN = r"^[^_/]+_[^_/]+_2\.dat$"

# Track folder "trip<key>", where the key is one or more groups of four:
# a traveller's initial and a three-digit trip number (e.g. K014R007).
TRACK_KEY_PATTERN = r"(?:^|/)trip((?:[A-Z0-9]{4})+)/"

# Flight number in a track file name: the first run of three or more capitals
# or digits after the trip folder, as in "Flight_XQ101.csv" or
# "XQ101-204cb385.csv".
TRACK_FLIGHT_PATTERN = r"/trip[^/]*/[^/]*?([0-9A-Z]{3,})[^/]*\.csv$"


def clean_airport_name(name: Column) -> Column:
    """Drop all white space at both ends, then a stray trailing '",' and white space before it."""
    return F.regexp_replace(F.regexp_replace(name, r"(?U)^\s+|\s+$", ""), r'(?U)\s*",$', "")


def normalize_flight_number(flight_no: Column, strip_zeros: bool = False) -> Column:
    """Canonical flight number used as a join key between logs and tracks.

    The first two characters (the airline prefix, which may hold a digit) are
    kept; the rest is left-padded with spaces to four characters and never
    truncated, so "OS76" becomes "OS  76" and "AB12345" stays as it is.
    With ``strip_zeros`` leading zeros of the number are dropped first, so
    "QV0417" and "QV417" meet. Null stays null.
    """
    trimmed = F.trim(flight_no)
    prefix = F.substring(trimmed, 1, 2)
    rest = F.substring(trimmed, 3, 1_000_000)
    if strip_zeros:
        rest = F.regexp_replace(rest, r"^0+(?=.)", "")
    padded = F.lpad(rest, F.greatest(F.lit(4), F.length(rest)), " ")
    return F.when(trimmed.isNull() | (trimmed == ""), F.lit(None).cast("string")) \
            .otherwise(F.concat(prefix, padded))


def person_from_file_name(file_name: Column) -> Column:
    """The traveller named in a log file name, title-cased: "log_anna_2.dat" -> "Anna"."""
    base = F.regexp_extract(file_name, r"([^/]+)$", 1)
    return F.initcap(F.split_part(base, F.lit("_"), F.lit(2)))


def airport_code(code: Column) -> Column:
    """Trimmed, upper-case airport code; empty becomes null."""
    cleaned = F.upper(F.trim(code))
    return F.when(cleaned != "", cleaned)


def track_trip_key(path: Column) -> Column:
    """Joint trip key from a track path, or null when the folder is malformed."""
    return F.nullif(F.regexp_extract(path, TRACK_KEY_PATTERN, 1), F.lit(""))


def track_flight_number(path: Column) -> Column:
    """Raw flight number from a track file name, or null when absent."""
    return F.nullif(F.regexp_extract(path, TRACK_FLIGHT_PATTERN, 1), F.lit(""))
