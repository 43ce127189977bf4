"""aerolog: air-travel history analytics on Spark DataFrames.

Travellers keep flight logs; an airport dimension gives coordinates and
countries; recorded position tracks give the true path of some flights.
This package merges shared journeys, computes ellipsoidal distances,
bearings and great-circle paths, ranks airports, summarises routes and
trips, and produces report tables, for all travellers at once.

Layout:

- ``aerolog.sources``: readers for the tables and for raw log, airport and
  track files, plus the table writers.
- ``aerolog.functions``: column expressions (geodesy, text cleaning).
- ``aerolog.operators``: DataFrame -> DataFrame building blocks.
- ``aerolog.plans``: whole jobs that read tables and return or write results.
- ``aerolog.streaming``: the continuous track-fix ingest.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
