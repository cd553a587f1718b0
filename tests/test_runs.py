"""Tests for looking up the latest run in a large run log."""

from tests.support import make_dataframe, rows_of
from tillbook.operators.runs import filter_candidate_runs, with_last_run


def test_last_run_lookup_searches_only_runs_near_requests(spark):
    runs = [
        {"run_id": day, "ts": f"2024-01-{day:02d} 12:00:00"} for day in range(1, 31)
    ]
    runs += [{"run_id": 40, "ts": "2024-01-09 12:00:00"}]
    runs += [{"run_id": 50, "device_id": "b", "ts": "2024-01-20 12:00:00"}]
    request_times = [
        ("a", "10 08"),
        ("a", "12 12"),
        ("b", "10 08"),
        ("b", "25 08"),
        ("c", "10 08"),
    ]
    rows = [
        {
            "request_id": request_id,
            "device_id": device_id,
            "ts": f"2024-01-{day_hour}:00:00",
        }
        for request_id, (device_id, day_hour) in enumerate(request_times)
    ]
    requests_df = make_dataframe(spark, "requests", rows)

    candidates_df = filter_candidate_runs(
        requests_df, make_dataframe(spark, "runs", runs)
    )

    assert rows_of(candidates_df, "run_id") == [(9,), (10,), (11,), (12,), (40,), (50,)]
    last_runs = rows_of(
        with_last_run(requests_df, candidates_df), "request_id", "run_id"
    )
    assert last_runs == [(0, 40), (1, 12), (2, None), (3, 50), (4, None)]
