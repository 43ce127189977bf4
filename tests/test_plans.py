"""Plan shapes of every flight-table job: nothing funnels all rows into one task.

No exchange to a single partition (an unpartitioned window, global sort or
global limit), and no join that emits all pairs (cartesian or nested-loop).
"""

from __future__ import annotations

import pytest

from aerolog.plans import flight_tables as ft

JOBS = [ft.range_ring, ft.person_flights_flat, ft.merged_flights_flat, ft.airport_ranking,
        ft.route_summary, ft.leg_summary, ft.trip_summary, ft.top_trips, ft.top_trip_airports,
        ft.trip_airports, ft.distance_histogram, ft.heading_rose, ft.pair_paths,
        ft.route_paths, ft.trip_paths, ft.trip_bbox, ft.regional_view, ft.track_file_keys,
        ft.flight_tracks, ft.track_summary, ft.trip_tracks, ft.moving_fix_table,
        ft.flown_flights, ft.trip_map_box, ft.regional_routes, ft.top_trip_paths, ft.nested_tracks]

FORBIDDEN = ["SinglePartition", "CartesianProduct", "BroadcastNestedLoopJoin"]


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_plan_never_funnels_rows(spark, data_root, job):
    df = job(spark, f"{data_root}/sf0.001")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not [word for word in FORBIDDEN if word in plan]


@pytest.mark.parametrize("job", [ft.pair_paths, ft.route_paths, ft.trip_paths], ids=lambda j: j.__name__)
def test_path_vertices_are_not_shuffled(spark, data_root, job):
    lines = job(spark, f"{data_root}/sf0.001")._jdf.queryExecution().executedPlan().toString().splitlines()
    at = next(i for i, line in enumerate(lines) if "Generate explode(sequence(" in line)
    # The operators that the vertices pass through stand above, less indented.
    depth = lines[at].index("Generate")
    above = []
    for line in reversed(lines[:at]):
        column = len(line) - len(line.lstrip(" :+-"))
        if column < depth:
            depth = column
            above.append(line)
    assert above and not [line for line in above if "Exchange" in line]
