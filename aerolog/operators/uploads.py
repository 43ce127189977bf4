"""Reading whole track files: their fixes, and the lines that need repair.

An uploaded file is one row with its whole text. Its lines are read, numbered and freed
of repeats inside that row, so nothing is shuffled and files of one flight each spread
over tasks as they are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerolog.operators import tracks as tr

HEADER = "Timestamp,UTC,Callsign,Position,Altitude,Speed,Direction"
TIME = r"[0-9]{1,12},[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z,"
WHOLE_OR_NOTHING = r"(?:,(?:[+-]?[0-9]{1,9})?){3}"
# A line of seven fields, with any quoted or missing position and with a readable one.
SEVEN_FIELDS = rf"\A{TIME}[^,\"]*,(?:\"[^\"]*\")?{WHOLE_OR_NOTHING}\z"
FIX_LINE = rf"\A{TIME}[^,\"]*,\"{tr.POSITION}\"{WHOLE_OR_NOTHING}\z"

UPLOAD_QUARANTINE_COLUMNS = ["path", "line_no", "line", "reason"]


def file_lines(uploads: DataFrame) -> DataFrame:
    """path, line_no, line and epoch_s of every line of the uploaded CSV files that counts.

    Readable lines have their time as ``epoch_s``; of those with the same time the first
    counts. Unreadable lines have none and count once per text. The header and blank
    lines are left out. Lines end with ``\\n`` or ``\\r\\n``, the last one also with nothing.
    """
    def entry(line: Column, at: Column) -> Column:
        readable = line.rlike(FIX_LINE) & F.try_to_timestamp(F.split_part(line, F.lit(","), F.lit(2))).isNotNull()
        return F.struct(F.when(readable, F.split_part(line, F.lit(","), F.lit(1)).cast("long")).alias("epoch_s"),
                        F.when(~readable, line).alias("unreadable"), (at + 1).alias("line_no"),
                        line.alias("line"))

    def counts(entry: Column, at: Column) -> Column:
        before = F.get("entries", at - 1)
        return (at == 0) | ~(entry["epoch_s"].eqNullSafe(before["epoch_s"])
                             & entry["unreadable"].eqNullSafe(before["unreadable"]))

    lines = F.transform(F.split("content", r"\r?\n|\r\z"), entry)
    written = F.filter(lines, lambda e: (F.trim(e["line"]) != "")
                       & ~((e["line_no"] == 1) & (e["line"] == HEADER)))
    # Sorted, repeats stand side by side, the first one first.
    return (uploads.filter(F.col("path").endswith(".csv"))
            .select("path", F.sort_array(written).alias("entries"))
            .select("path", F.inline(F.filter("entries", counts)))
            .select("path", "line_no", "line", "epoch_s"))


def routed_lines(uploads: DataFrame, min_speed: int = 30) -> DataFrame:
    """Moving fixes and unreadable lines of uploaded files, tagged with their destination.

    The fixes have the columns of the fix table. Unreadable lines go to the quarantine
    whatever their speed, with their text, first line number and a reason. Readable
    fixes below ``min_speed`` or without a speed are dropped.
    """
    last = F.split(F.substring_index("line", '"', -1), ",")
    readable = F.col("epoch_s").isNotNull()

    def when_readable(value: Column, type_name: str) -> Column:
        return F.when(readable, F.nullif(F.trim(value), F.lit("")).cast(type_name))

    place = F.split(F.split_part("line", F.lit('"'), F.lit(2)), ",")
    reason = (F.when(F.col("line").rlike(FIX_LINE), "unreadable time")
              .when(F.col("line").rlike(SEVEN_FIELDS), "unreadable position").otherwise("unreadable fields"))
    rows = file_lines(uploads).select(
        "path", "epoch_s", F.when(readable, F.timestamp_seconds("epoch_s")).alias("utc"),
        F.when(readable, F.split_part("line", F.lit(","), F.lit(3))).alias("callsign"),
        when_readable(F.get(place, F.lit(0)), "double").alias("lat"),
        when_readable(F.get(place, F.lit(1)), "double").alias("lon"),
        when_readable(F.get(last, F.lit(1)), "int").alias("altitude"),
        when_readable(F.get(last, F.lit(2)), "int").alias("speed"),
        when_readable(F.get(last, F.lit(3)), "int").alias("direction"),
        F.when(~readable, F.col("line_no")).alias("line_no"), F.when(~readable, F.col("line")).alias("line"),
        F.when(~readable, reason).alias("reason"),
        F.when(readable, tr.FIX_TABLE).otherwise(tr.QUARANTINE_TABLE).alias(tr.DESTINATION_COLUMN))
    return rows.filter((F.col("speed") >= min_speed) | (F.col(tr.DESTINATION_COLUMN) == tr.QUARANTINE_TABLE))
