"""Every job with reference SQL returns exactly what DuckDB computes from the same landing tables."""

import pytest

from oracle import assert_same
from tessera.plans import dimension, employees, gate, quality, reconcile, rides, spend, trips, units

CASES = {
    "silver_trips": (trips.silver_trips, trips.SILVER_TRIPS_SQL),
    "fact_trips": (trips.fact_trips, trips.FACT_TRIPS_SQL),
    "silver_unit_snapshots": (units.silver_unit_snapshots, units.SILVER_UNIT_SNAPSHOTS_SQL),
    "unit_history": (units.unit_history, units.UNIT_HISTORY_SQL),
    "employee_history": (employees.employee_history, employees.EMPLOYEE_HISTORY_SQL),
    "cost_center_daily_spend": (spend.cost_center_daily_spend, spend.COST_CENTER_DAILY_SPEND_SQL),
    "region_monthly_spend": (spend.region_monthly_spend, spend.REGION_MONTHLY_SPEND_SQL),
    "closing_by_file_vs_event_date": (spend.closing_by_file_vs_event_date, spend.CLOSING_BY_FILE_VS_EVENT_DATE_SQL),
    "employee_monthly_spend": (spend.employee_monthly_spend, spend.EMPLOYEE_MONTHLY_SPEND_SQL),
    "top_riders_per_month": (spend.top_riders_per_month, spend.TOP_RIDERS_PER_MONTH_SQL),
    "payment_status_summary": (spend.payment_status_summary, spend.PAYMENT_STATUS_SUMMARY_SQL),
    "attribution_drift": (spend.attribution_drift, spend.ATTRIBUTION_DRIFT_SQL),
    "spend_by_unit_version": (spend.spend_by_unit_version, spend.SPEND_BY_UNIT_VERSION_SQL),
    "trip_vs_unit_cost_center": (spend.trip_vs_unit_cost_center, spend.TRIP_VS_UNIT_COST_CENTER_SQL),
    "attribution_timeline": (spend.attribution_timeline, spend.ATTRIBUTION_TIMELINE_SQL),
    "missing_file_dates": (quality.missing_file_dates, quality.MISSING_FILE_DATES_SQL),
    "duplicate_trip_keys": (quality.duplicate_trip_keys, quality.DUPLICATE_TRIP_KEYS_SQL),
    "trip_key_uniqueness": (quality.trip_key_uniqueness, quality.TRIP_KEY_UNIQUENESS_SQL),
    "arrival_mismatches": (quality.arrival_mismatches, quality.ARRIVAL_MISMATCHES_SQL),
    "rejected_trip_rows": (quality.rejected_trip_rows, quality.REJECTED_TRIP_ROWS_SQL),
    "rejected_snapshot_rows": (quality.rejected_snapshot_rows, quality.REJECTED_SNAPSHOT_ROWS_SQL),
    "ignored_snapshot_corrections": (quality.ignored_snapshot_corrections, quality.IGNORED_SNAPSHOT_CORRECTIONS_SQL),
    "ignored_trip_corrections": (quality.ignored_trip_corrections, quality.IGNORED_TRIP_CORRECTIONS_SQL),
    "trip_time_anomalies": (quality.trip_time_anomalies, quality.TRIP_TIME_ANOMALIES_SQL),
    "out_of_order_snapshots": (quality.out_of_order_snapshots, quality.OUT_OF_ORDER_SNAPSHOTS_SQL),
    "content_hash_collisions": (quality.content_hash_collisions, quality.CONTENT_HASH_COLLISIONS_SQL),
    "late_trip_partitions": (quality.late_trip_partitions, quality.LATE_TRIP_PARTITIONS_SQL),
    "versions_per_unit": (dimension.versions_per_unit, dimension.VERSIONS_PER_UNIT_SQL),
    "current_units": (dimension.current_units, dimension.CURRENT_UNITS_SQL),
    "units_as_of": (dimension.units_as_of, dimension.UNITS_AS_OF_SQL),
    "unit_cost_center_timeline": (dimension.unit_cost_center_timeline, dimension.UNIT_COST_CENTER_TIMELINE_SQL),
    "cost_center_transfers": (dimension.cost_center_transfers, dimension.COST_CENTER_TRANSFERS_SQL),
    "unit_reorganizations": (dimension.unit_reorganizations, dimension.UNIT_REORGANIZATIONS_SQL),
    "reverted_changes": (dimension.reverted_changes, dimension.REVERTED_CHANGES_SQL),
    "history_audit": (dimension.history_audit, dimension.HISTORY_AUDIT_SQL),
    "vanished_units": (dimension.vanished_units, dimension.VANISHED_UNITS_SQL),
    "snapshot_diffs": (dimension.snapshot_diffs, dimension.SNAPSHOT_DIFFS_SQL),
    "snapshot_changes": (dimension.snapshot_changes, dimension.SNAPSHOT_CHANGES_SQL),
    "expire_changed_versions": (dimension.expire_changed_versions, dimension.EXPIRE_CHANGED_VERSIONS_SQL),
    "open_new_versions": (dimension.open_new_versions, dimension.OPEN_NEW_VERSIONS_SQL),
    "assign_unit_keys": (dimension.assign_unit_keys, dimension.ASSIGN_UNIT_KEYS_SQL),
    "landing_order_history": (dimension.landing_order_history, dimension.LANDING_ORDER_HISTORY_SQL),
    "fact_multiplicity_check": (dimension.fact_multiplicity_check, dimension.FACT_MULTIPLICITY_CHECK_SQL),
    "employee_transfers": (employees.employee_transfers, employees.EMPLOYEE_TRANSFERS_SQL),
    "fact_trips_two_dims": (employees.fact_trips_two_dims, employees.FACT_TRIPS_TWO_DIMS_SQL),
    "employee_unit_mismatches": (employees.employee_unit_mismatches, employees.EMPLOYEE_UNIT_MISMATCHES_SQL),
    "riders_without_employee_version": (
        employees.riders_without_employee_version,
        employees.RIDERS_WITHOUT_EMPLOYEE_VERSION_SQL,
    ),
    "orphan_facts": (reconcile.orphan_facts, reconcile.ORPHAN_FACTS_SQL),
    "reconcile_fact_counts": (reconcile.reconcile_fact_counts, reconcile.RECONCILE_FACT_COUNTS_SQL),
    "orphan_fact_reasons": (reconcile.orphan_fact_reasons, reconcile.ORPHAN_FACT_REASONS_SQL),
    "list_unit_snapshots": (dimension.list_unit_snapshots, dimension.LIST_UNIT_SNAPSHOTS_SQL),
    "overlapping_rides": (rides.overlapping_rides, rides.OVERLAPPING_RIDES_SQL),
    "job_quality_gate": (gate.job_quality_gate, gate.JOB_QUALITY_GATE_SQL),
    "damaged_unit_codes": (reconcile.damaged_unit_codes, reconcile.DAMAGED_UNIT_CODES_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, data_dir, name):
    job, sql = CASES[name]
    assert_same(job(spark, data_dir), data_dir, sql)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql_on_odd_rows(spark, odd_dir, name):
    job, sql = CASES[name]
    assert_same(job(spark, odd_dir), odd_dir, sql)
