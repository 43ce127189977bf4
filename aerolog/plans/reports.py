"""The report job: every report table for all travellers, written in one run.

Person flights feed every table, so they are materialised once (a reliable
checkpoint in the cluster's shared folder, or a written table there) and the
lineage is cut: a lost executor then recomputes from that copy, not from the
raw logs.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolog import session
from aerolog.operators import distributions, paths, routes, trips
from aerolog.plans import flight_tables as ft
from aerolog.sources import reports, sinks


def materialize(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Cut the lineage of ``df``: checkpoint it, or write and re-read it in the shared folder."""
    if spark.sparkContext.getCheckpointDir():
        return df.checkpoint(eager=True)
    path = session.fresh_table_path(spark, name)
    sinks.write_table(df, path)
    return sinks.read_back(spark, path)


def report_tables(spark: SparkSession, tables_dir: str, home: str | None = None,
                  top_n: int = 5) -> dict[str, DataFrame]:
    """The overview and top-trip report tables, sharing one materialised flight table."""
    dim = ft.airport_dimension(spark, tables_dir)
    code = ft.default_home(spark, tables_dir) if home is None else home
    pf = materialize(spark, ft.person_flights(spark, tables_dir), "person-flights")
    route_table = routes.route_summary(pf)
    trip_table = trips.trip_summary(trips.leg_summary(pf))
    top = trips.trip_labels(trips.top_trips(trip_table, top_n))
    return {
        "airports": ft.airport_ranking(spark, tables_dir, code, pf),
        "range_ring": ft.range_ring(spark, tables_dir, code),
        "route_paths": paths.route_paths(route_table, dim),
        "distance_histogram": distributions.distance_histogram(pf),
        "heading_rose": distributions.heading_rose(pf),
        "top_trips": top.drop("airports"),
        "top_trip_airports": trips.top_trip_airports(top, dim),
        "top_trip_paths": paths.trip_paths(pf.join(top.select("person", "trip"),
                                                   ["person", "trip"], "left_semi"), dim),
    }


def write_report_tables(spark: SparkSession, tables_dir: str, out_root: str,
                        home: str | None = None, by_person: bool = False) -> dict[str, str]:
    """Compute and write every report table under ``out_root``; returns the paths."""
    return sinks.write_reports(report_tables(spark, tables_dir, home), out_root, by_person)


def update_reports(spark: SparkSession, tables_dir: str, root: str | None = None,
                   home: str | None = None) -> DataFrame:
    """Bring every report table under ``root`` up to date; report, person and n_rows of each.

    Only travellers whose rows changed are written (see :mod:`aerolog.sources.reports`).
    The range ring, which belongs to no traveller, is kept by bearing and has no person.
    """
    root = root or session.fresh_table_path(spark, "reports")
    counts = []
    for name, table in report_tables(spark, tables_dir, home).items():
        key = "person" if "person" in table.columns else table.columns[0]
        reports.update_report(table, f"{root}/{name}", key)
        person = F.col("person") if key == "person" else F.lit(None).cast("string").alias("person")
        counts.append(reports.read_report(spark, f"{root}/{name}", key).groupBy(
            F.lit(name).alias("report"), person).agg(F.count(F.lit(1)).alias("n_rows")))
    return reduce(DataFrame.unionByName, counts)
