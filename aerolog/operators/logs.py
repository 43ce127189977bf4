"""Traveller flight logs: selecting the current log set and cleaning rows."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolog.functions import text

# Columns a log line carries besides its file and line number.
LOG_DATA_COLUMNS = ["trip", "leg", "flight_date", "flight_no", "dep", "arr", "carrier",
                    "dur_h", "dur_min", "registration", "aircraft_type"]


def current_logs(flight_log: DataFrame, pattern: str = text.CURRENT_LOG_PATTERN) -> DataFrame:
    """Rows of log files whose name matches the current set ("..._2.dat")."""
    return flight_log.filter(F.col("file_name").rlike(pattern))


def drop_blank_lines(flight_log: DataFrame) -> DataFrame:
    """Drop lines where every data column is empty."""
    any_value = reduce(lambda a, b: a | b,
                       [F.col(c).isNotNull() for c in LOG_DATA_COLUMNS])
    return flight_log.filter(any_value)


def tag_person(flight_log: DataFrame) -> DataFrame:
    """Add ``person``, the traveller named in the file name, title-cased."""
    return flight_log.withColumn("person", text.person_from_file_name(F.col("file_name")))


def flight_duration(flight_log: DataFrame) -> DataFrame:
    """Replace hours and minutes by ``sched_min``; null when either part is missing.

    Minutes of 60 or more simply add up (1 h 75 min is 135 minutes).
    """
    return (flight_log
            .withColumn("sched_min", F.col("dur_h") * 60 + F.col("dur_min"))
            .drop("dur_h", "dur_min"))


def clean_logs(flight_log: DataFrame, pattern: str = text.CURRENT_LOG_PATTERN,
               strip_zeros: bool = False) -> DataFrame:
    """Current, non-blank log lines with traveller, clean codes and duration.

    Airport codes are trimmed and upper-cased; flight numbers are normalised
    to the join-key form (see :func:`aerolog.functions.text.normalize_flight_number`).
    """
    rows = drop_blank_lines(current_logs(flight_log, pattern))
    rows = tag_person(rows)
    rows = rows.withColumns({
        "dep": text.airport_code(F.col("dep")),
        "arr": text.airport_code(F.col("arr")),
        "flight_no": text.normalize_flight_number(F.col("flight_no"), strip_zeros),
    })
    return flight_duration(rows)
