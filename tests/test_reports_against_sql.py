"""Every job that has reference SQL gives the same rows as that SQL in DuckDB."""

from __future__ import annotations

import os

import pytest

from strata.plans import customers, customers_sql, flights, flights_sql, incremental, network, roster, roster_sql
from strata.plans import steps

from conftest import data_root, duckdb_views, rows_of, sql_rows

CASES = [
    (flights.delay_report, flights_sql.DELAY_REPORT_SQL),
    (flights.delay_totals, flights_sql.DELAY_TOTALS_SQL),
    (flights.delay_report_nested, flights_sql.DELAY_REPORT_NESTED_SQL),
    (flights.delay_report_skip_header, flights_sql.DELAY_REPORT_SKIP_HEADER_SQL),
    (flights.departure_delay_report, flights_sql.DEPARTURE_DELAY_REPORT_SQL),
    (flights.airline_daily_delays, flights_sql.AIRLINE_DAILY_DELAYS_SQL),
    (flights.airport_traffic, flights_sql.AIRPORT_TRAFFIC_SQL),
    (flights.top_delayed_airports, flights_sql.TOP_DELAYED_AIRPORTS_SQL),
    (flights.worst_flights_per_airport, flights_sql.WORST_FLIGHTS_PER_AIRPORT_SQL),
    (flights.delay_rollup, flights_sql.DELAY_ROLLUP_SQL),
    (flights.delay_histogram, flights_sql.DELAY_HISTOGRAM_SQL),
    (flights.airport_rolling_week, flights_sql.AIRPORT_ROLLING_WEEK_SQL),
    (flights.late_arrivals, flights_sql.LATE_ARRIVALS_SQL),
    (flights.route_delay_report, flights_sql.ROUTE_DELAY_REPORT_SQL),
    (flights.route_monthly_trend, flights_sql.ROUTE_MONTHLY_TREND_SQL),
    (flights.airline_monthly_rank, flights_sql.AIRLINE_MONTHLY_RANK_SQL),
    (flights.flights_latest, flights_sql.FLIGHTS_LATEST_SQL),
    (flights.flight_corrections, flights_sql.FLIGHT_CORRECTIONS_SQL),
    (flights.drop_file_profile, flights_sql.DROP_FILE_PROFILE_SQL),
    (flights.duplicate_deliveries, flights_sql.DUPLICATE_DELIVERIES_SQL),
    (flights.delay_report_as_of, flights_sql.DELAY_REPORT_AS_OF_SQL),
    (flights.flight_lines_ingest, flights_sql.FLIGHT_LINES_INGEST_SQL),
    (network.route_components, flights_sql.ROUTE_COMPONENTS_SQL),
    (network.hop_distance, flights_sql.HOP_DISTANCE_SQL),
    (incremental.delay_report_incremental, flights_sql.DELAY_REPORT_SQL),
    (incremental.flights_upsert_incremental, flights_sql.FLIGHTS_LATEST_SQL),
    (incremental.customers_layered_resume, customers_sql.CUSTOMERS_LAYERED_SQL),
    (customers.customer_lines_ingest, customers_sql.CUSTOMER_LINES_INGEST_SQL),
    (customers.customer_upsert, customers_sql.CUSTOMER_UPSERT_SQL),
    (customers.customers_per_state, customers_sql.CUSTOMERS_PER_STATE_SQL),
    (customers.repeat_customers, customers_sql.REPEAT_CUSTOMERS_SQL),
    (customers.zip_state_conflicts, customers_sql.ZIP_STATE_CONFLICTS_SQL),
    (customers.customers_text_export, customers_sql.CUSTOMERS_TEXT_EXPORT_SQL),
    (customers.customer_history, customers_sql.CUSTOMER_HISTORY_SQL),
    (customers.customer_moves, customers_sql.CUSTOMER_MOVES_SQL),
    (customers.customer_snapshot_diff, customers_sql.CUSTOMER_SNAPSHOT_DIFF_SQL),
    (customers.customer_drop_profile, customers_sql.CUSTOMER_DROP_PROFILE_SQL),
    (customers.zip_check, customers_sql.ZIP_CHECK_SQL),
    (customers.zip_quarantine, customers_sql.ZIP_QUARANTINE_SQL),
    (customers.customers_filtered, customers_sql.CUSTOMERS_FILTERED_SQL),
    (customers.customers_distinct, customers_sql.CUSTOMERS_DISTINCT_SQL),
    (customers.customers_layered, customers_sql.CUSTOMERS_LAYERED_SQL),
    (customers.dump_lines_ingest, customers_sql.DUMP_LINES_INGEST_SQL),
    (customers.dump_index_by_id, customers_sql.DUMP_INDEX_BY_ID_SQL),
    (customers.trusted_union, customers_sql.TRUSTED_UNION_SQL),
    (roster.snapshot_cogroup, roster_sql.SNAPSHOT_COGROUP_SQL),
    (roster.change_classify, roster_sql.CHANGE_CLASSIFY_SQL),
    (roster.change_report, roster_sql.CHANGE_REPORT_SQL),
    (roster.change_counts_by_month, roster_sql.CHANGE_COUNTS_BY_MONTH_SQL),
    (roster.snapshot_upsert, roster_sql.SNAPSHOT_UPSERT_SQL),
    (roster.snapshot_merge, roster_sql.SNAPSHOT_MERGE_SQL),
    (roster.staff_history, roster_sql.STAFF_HISTORY_SQL),
    (roster.department_totals, roster_sql.DEPARTMENT_TOTALS_SQL),
    (roster.staff_duplicate_keys, roster_sql.STAFF_DUPLICATE_KEYS_SQL),
    (roster.department_transitions, roster_sql.DEPARTMENT_TRANSITIONS_SQL),
    (roster.pay_changes, roster_sql.PAY_CHANGES_SQL),
    (flights.airport_delay_share, flights_sql.AIRPORT_DELAY_SHARE_SQL),
    (customers.customer_zip_changes, customers_sql.CUSTOMER_ZIP_CHANGES_SQL),
    (flights.quarantine_trend, flights_sql.QUARANTINE_TREND_SQL),
    (flights.origin_punctuality, flights_sql.ORIGIN_PUNCTUALITY_SQL),
    (roster.roster_merge_incremental, roster_sql.ROSTER_MERGE_INCREMENTAL_SQL),
    (steps.first_element_step, flights_sql.DELAY_REPORT_SQL),
    (steps.from_values_step, roster_sql.CHANGE_COUNTS_DESCRIBED_SQL),
    (steps.sum_per_key_step, flights_sql.DELAY_TOTALS_SQL),
    (steps.distinct_rows_step, customers_sql.CUSTOMERS_DISTINCT_SQL),
    (steps.index_by_key_step, customers_sql.DUMP_INDEX_BY_ID_SQL),
    (steps.all_digits_step, customers_sql.ZIP_CHECK_SQL),
    (steps.classify_changes_step, roster_sql.CHANGE_CLASSIFY_SQL),
    (steps.upsert_by_key_step, roster_sql.SNAPSHOT_UPSERT_SQL),
    (steps.map_with_setup_step, customers_sql.DUMP_LINES_INGEST_SQL),
    (steps.dedup_by_key_step, customers_sql.EARLIEST_TRIPLE_SQL),
    (steps.filter_positive_step, flights_sql.POSITIVE_DELAY_ROWS_SQL),
    (steps.count_per_key_step, flights_sql.FLIGHTS_PER_AIRPORT_SQL),
]


@pytest.fixture(scope="module")
def con():
    return duckdb_views(data_root("sf0.01"))


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, con, job, sql):
    df = job(spark, data_root("sf0.01"))
    got = rows_of(df)
    expected = sql_rows(con, sql)
    assert df.columns == con.sql(sql).columns
    assert got == expected


ODD_CASES = [
    (flights.quarantine_trend, flights_sql.QUARANTINE_TREND_SQL),
    (flights.origin_punctuality, flights_sql.ORIGIN_PUNCTUALITY_SQL),
    (roster.roster_merge_incremental, roster_sql.ROSTER_MERGE_INCREMENTAL_SQL),
    (flights.flight_lines_ingest, flights_sql.FLIGHT_LINES_INGEST_SQL),
    (flights.delay_report, flights_sql.DELAY_REPORT_SQL),
    (flights.duplicate_deliveries, flights_sql.DUPLICATE_DELIVERIES_SQL),
    (customers.customer_lines_ingest, customers_sql.CUSTOMER_LINES_INGEST_SQL),
    (customers.customer_history, customers_sql.CUSTOMER_HISTORY_SQL),
    (customers.customers_layered, customers_sql.CUSTOMERS_LAYERED_SQL),
    (customers.dump_lines_ingest, customers_sql.DUMP_LINES_INGEST_SQL),
    (roster.change_report, roster_sql.CHANGE_REPORT_SQL),
    (roster.change_counts_by_month, roster_sql.CHANGE_COUNTS_BY_MONTH_SQL),
    (roster.staff_history, roster_sql.STAFF_HISTORY_SQL),
    (roster.staff_duplicate_keys, roster_sql.STAFF_DUPLICATE_KEYS_SQL),
    (roster.pay_changes, roster_sql.PAY_CHANGES_SQL),
]


@pytest.mark.parametrize("job,sql", ODD_CASES, ids=[c[0].__name__ for c in ODD_CASES])
def test_job_matches_reference_sql_on_odd_rows(spark, job, sql):
    root = data_root("odd")
    if not os.path.isdir(root):
        pytest.skip("no odd tables next to the scale folders")
    con = duckdb_views(root)
    df = job(spark, root)
    assert rows_of(df) == sql_rows(con, sql)
