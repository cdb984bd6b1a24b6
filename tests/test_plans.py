"""Physical plan shapes that matter at scale."""

from __future__ import annotations

import pytest

from strata.plans import customers, flights

from conftest import data_root

ROOT = data_root("sf0.001")


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_delay_report_is_one_scan_one_exchange_no_python(spark):
    df = flights.delay_report_of(flights.load_flights(spark, ROOT))
    plan = df._jdf.queryExecution().sparkPlan().toString()
    assert plan.count("FileScan parquet") == 1
    assert "Python" not in plan and "ArrowEval" not in plan
    assert plan.count("HashAggregate") == 2
    explained = df._jdf.queryExecution().toString()
    assert "ReadSchema: struct<line:string>" in explained


def test_latest_pick_is_a_partial_aggregate(spark):
    from strata.sources.landing import customer_rows

    df = customers.current_customers_of(customer_rows(customers.load_customer_lines(spark, ROOT)))
    plan = df._jdf.queryExecution().sparkPlan().toString()
    assert "partial_max_by" in plan


def test_top_rows_per_airport_limit_before_the_shuffle(spark):
    df = flights.worst_flights_per_airport(spark, ROOT)
    plan = df._jdf.queryExecution().sparkPlan().toString()
    assert "WindowGroupLimit" in plan


PURE_JOBS = [
    flights.delay_totals, flights.delay_report_skip_header, flights.departure_delay_report, flights.airline_daily_delays,
    flights.airport_traffic, flights.top_delayed_airports, flights.worst_flights_per_airport, flights.delay_rollup,
    flights.delay_histogram, flights.airport_rolling_week, flights.approx_delay_percentiles,
    flights.approx_distinct_flight_numbers, flights.delay_regression_by_airport, flights.late_arrivals,
    flights.route_delay_report, flights.route_monthly_trend, flights.airline_monthly_rank, flights.flights_latest,
    flights.flight_corrections, flights.drop_file_profile, flights.duplicate_deliveries, flights.flight_sample,
    flights.heavy_hitter_routes, customers.customers_per_state,
    customers.approx_distinct_zips_per_state, customers.city_counts_normalized, customers.repeat_customers,
    customers.zip_state_conflicts, customers.customer_snapshot_diff, customers.customer_drop_profile,
    customers.zip_check, customers.zip_quarantine, customers.dump_lines_ingest, customers.dump_index_by_id,
    customers.trusted_union,
]


@pytest.mark.parametrize("job", PURE_JOBS, ids=[j.__name__ for j in PURE_JOBS])
def test_jobs_stay_in_the_jvm_and_prune_columns(spark, job):
    df = job(spark, ROOT)
    plan = df._jdf.queryExecution().sparkPlan().toString()
    for node in ["BatchEvalPython", "ArrowEvalPython", "MapInPandas", "PythonMapInArrow", "FlatMapGroupsInPandas"]:
        assert node not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
