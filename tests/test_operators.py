"""Operator semantics on small hand-built rows, including the easy-to-get-wrong cases."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tessera.functions import content_hash, file_date, money_sum, normalize_label
from tessera.operators.checks import audit_history, missing_dates
from tessera.operators.cleanse import dedup_latest, split_required
from tessera.operators.history import assign_surrogate_keys, build_history, detect_changes, history_in_application_order
from tessera.operators.joins import point_in_time_join, unseen_rows
from tessera.operators.key_filter import maybe_repeated
from tessera.plans.trips import build_fact, latest_deliveries, latest_deliveries_apart
from tessera.streaming.silver import first_deliveries

D = dt.date
T = dt.datetime

SNAPSHOT_SCHEMA = "unit_code string, unit_name string, region string, cost_center string, snapshot_date date"
TRACKED = ["unit_name", "region", "cost_center"]


def history_rows(spark, rows):
    snapshots = spark.createDataFrame(rows, SNAPSHOT_SCHEMA)
    h = build_history(snapshots, ["unit_code"], TRACKED, sk_col="sk_unit")
    return sorted(h.collect(), key=lambda r: (r.unit_code, r.valid_from))


def test_revert_gives_three_versions_and_joint_change_gives_one(spark):
    rows = [
        ("A", "n", "r", "cc1", D(2025, 1, 1)),
        ("A", "n", "r", "cc2", D(2025, 2, 1)),
        ("A", "n", "r", "cc1", D(2025, 3, 1)),
        ("B", "n", "r", "cc", D(2025, 1, 1)),
        ("B", "n2", "r2", "cc", D(2025, 2, 1)),
        ("B", "n2", "r2", "cc", D(2025, 3, 1)),
    ]
    h = history_rows(spark, rows)
    a = [r for r in h if r.unit_code == "A"]
    b = [r for r in h if r.unit_code == "B"]
    assert [r.cost_center for r in a] == ["cc1", "cc2", "cc1"]
    assert [(r.valid_from, r.valid_to, r.is_current) for r in a] == [
        (D(2025, 1, 1), D(2025, 1, 31), False),
        (D(2025, 2, 1), D(2025, 2, 28), False),
        (D(2025, 3, 1), None, True),
    ]
    assert len(b) == 2 and b[1].valid_from == D(2025, 2, 1) and b[1].is_current


def test_unit_missing_from_later_snapshot_stays_current(spark):
    rows = [("A", "n", "r", "c", D(2025, 1, 1)), ("B", "n", "r", "c", D(2025, 1, 1)), ("B", "n", "r", "c2", D(2025, 2, 1))]
    h = history_rows(spark, rows)
    a = [r for r in h if r.unit_code == "A"]
    assert len(a) == 1 and a[0].is_current and a[0].valid_to is None


def test_null_parts_collide_in_hash_but_still_make_versions(spark):
    # (a, NULL, b) and (a, b, NULL) join to the same text, so their hashes are equal.
    rows = [("A", "a", None, "b", D(2025, 1, 1)), ("A", "a", "b", None, D(2025, 2, 1))]
    h = history_rows(spark, rows)
    assert len(h) == 2
    assert h[0].content_hash == h[1].content_hash


def test_content_hash_matches_sha256_of_joined_text(spark):
    import hashlib

    row = spark.createDataFrame([("x", "y", "z")], "a string, b string, c string").select(content_hash("a", "b", "c")).first()
    assert row[0] == hashlib.sha256(b"x||y||z").hexdigest()


def test_surrogate_keys_distinct_above_start_and_stable_under_repartition(spark):
    df = spark.createDataFrame(
        [(f"U{i:03d}", D(2025, 1, 1 + i % 5)) for i in range(200)], "unit_code string, valid_from date"
    )
    first = {(r.unit_code, r.valid_from): r.sk for r in assign_surrogate_keys(df, "valid_from", ["unit_code"], "sk", 100).collect()}
    again = {
        (r.unit_code, r.valid_from): r.sk
        for r in assign_surrogate_keys(df.repartition(7), "valid_from", ["unit_code"], "sk", 100).collect()
    }
    assert first == again
    assert len(set(first.values())) == 200 and min(first.values()) == 101 and max(first.values()) == 300
    ordered = sorted(first, key=lambda k: (k[1], k[0]))
    assert [first[k] for k in ordered] == list(range(101, 301))
    bucketed = assign_surrogate_keys(df, "valid_from", ["unit_code"], "sk", 0, buckets=4).select("sk").collect()
    assert sorted(r.sk for r in bucketed) == list(range(1, 201))


def fact_for(spark, trips, versions):
    t = spark.createDataFrame(
        trips,
        "trip_uuid string, event_date date, pickup_datetime timestamp_ntz, dropoff_datetime timestamp_ntz, "
        "employee_id string, unit_code string, fare_value double, distance_km double",
    )
    v = spark.createDataFrame(
        versions,
        "sk_unit bigint, unit_code string, unit_name string, region string, cost_center string, valid_from date, "
        "valid_to date",
    )
    return {r.trip_uuid: r for r in build_fact(t, v).collect()}


def test_point_in_time_join_bounds_are_inclusive_and_orphans_kept(spark):
    p = T(2025, 1, 1, 12)
    trips = [
        ("on_end", D(2025, 4, 30), p, p, "E", "U", 1.0, 1.0),
        ("on_start", D(2025, 5, 1), p, p, "E", "U", 2.0, 1.0),
        ("before", D(2025, 3, 31), p, p, "E", "U", 3.0, 1.0),
        ("unknown", D(2025, 5, 1), p, p, "E", "X", 4.0, 1.0),
    ]
    versions = [
        (1, "U", "n", "r", "CC-100", D(2025, 4, 1), D(2025, 4, 30)),
        (2, "U", "n", "r", "CC-400", D(2025, 5, 1), None),
    ]
    fact = fact_for(spark, trips, versions)
    assert len(fact) == 4
    assert fact["on_end"].cost_center == "CC-100"
    assert fact["on_start"].cost_center == "CC-400"
    assert fact["before"].sk_unit is None and fact["before"].cost_center is None
    assert fact["unknown"].sk_unit is None


def test_point_in_time_join_plans_an_equi_join_without_python(spark):
    trips = spark.createDataFrame([("t", "U", D(2025, 1, 1))], "trip_uuid string, unit_code string, event_date date")
    versions = spark.createDataFrame([("U", D(2025, 1, 1), None, 1)], "unit_code string, valid_from date, valid_to date, sk bigint")
    plan = point_in_time_join(trips, versions, ["unit_code"], "event_date")._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoopJoin" not in plan
    assert "BroadcastHashJoin" in plan or "SortMergeJoin" in plan or "ShuffledHashJoin" in plan
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan


TRIP_ROW = (
    "trip_uuid string, request_date date, pickup_datetime timestamp_ntz, fare_value double, payment_status string, "
    "source_file string, landed_at timestamp"
)


def test_latest_delivery_wins_in_batch_and_first_wins_in_stream_rule(spark):
    p = T(2025, 3, 1, 8)
    rows = spark.createDataFrame(
        [
            ("t1", D(2025, 3, 1), p, 10.0, "approved", "f1", T(2025, 3, 2)),
            ("t1", D(2025, 3, 1), p, 12.0, "approved", "f2", T(2025, 3, 9)),
        ],
        TRIP_ROW,
    )
    assert latest_deliveries(rows).first().fare_value == 12.0
    assert first_deliveries(rows).first().fare_value == 10.0


def test_equal_delivery_times_pick_the_same_row_under_any_partitioning(spark):
    p = T(2025, 3, 1, 8)
    rows = [("t1", D(2025, 3, 1), p, float(f), "approved", "f", T(2025, 3, 2)) for f in range(20)]
    df = spark.createDataFrame(rows, TRIP_ROW)
    winners = {latest_deliveries(df.repartition(n)).first().fare_value for n in (1, 3, 8)}
    assert winners == {0.0}


def test_rows_without_trip_id_or_pickup_are_set_aside(spark):
    p = T(2025, 3, 1, 8)
    df = spark.createDataFrame(
        [
            (None, D(2025, 3, 1), p, 1.0, "a", "f", T(2025, 3, 2)),
            (None, D(2025, 3, 1), p, 2.0, "a", "f", T(2025, 3, 2)),
            ("t2", D(2025, 3, 1), None, 3.0, "a", "f", T(2025, 3, 2)),
            ("t3", D(2025, 3, 1), p, 4.0, "a", "f", T(2025, 3, 2)),
        ],
        TRIP_ROW,
    )
    assert [r.trip_uuid for r in latest_deliveries(df).collect()] == ["t3"]
    valid, rejected = split_required(df, ["trip_uuid", "pickup_datetime"])
    assert valid.count() == 1 and rejected.count() == 3


def test_event_date_is_the_pickup_day_not_the_file_day(spark):
    df = spark.createDataFrame(
        [("t", D(2025, 3, 1), T(2025, 3, 1, 23, 50), 1.0, "a", "/l/daily_trips-2025_03_02.csv", T(2025, 3, 3))],
        TRIP_ROW,
    )
    row = latest_deliveries(df).select("event_date", file_date("source_file").alias("fd")).first()
    assert row.event_date == D(2025, 3, 1) and row.fd == D(2025, 3, 2)


def test_file_date_reads_resend_names_and_returns_null_without_a_date(spark):
    df = spark.createDataFrame([("/x/daily_trips-2025_04_05_resend.csv",), ("/x/readme.csv",)], "p string")
    assert [r[0] for r in df.select(file_date("p")).collect()] == [D(2025, 4, 5), None]


def test_unseen_rows_keeps_null_keys_and_drops_loaded_pairs(spark):
    incoming = spark.createDataFrame(
        [("A", D(2025, 1, 1), "fix"), ("B", D(2025, 1, 1), "new"), (None, D(2025, 1, 1), "nokey")],
        "unit_code string, snapshot_date date, v string",
    )
    existing = spark.createDataFrame([("A", D(2025, 1, 1), "orig")], "unit_code string, snapshot_date date, v string")
    got = sorted(r.v for r in unseen_rows(incoming, existing, ["unit_code", "snapshot_date"]).collect())
    assert got == ["new", "nokey"]
    assert unseen_rows(incoming, None, ["unit_code"]).count() == 3


def test_detect_changes_classifies_against_current_versions(spark):
    incoming = spark.createDataFrame(
        [("A", "n", "r", "c"), ("B", "n", "r", "c2"), ("C", "n", "r", "c")], "unit_code string, unit_name string, region string, cost_center string"
    )
    current = spark.createDataFrame(
        [("A", "n", "r", "c", D(2025, 1, 1)), ("B", "n", "r", "c", D(2025, 1, 1)), ("Z", "n", "r", "c", D(2025, 1, 1))],
        "unit_code string, unit_name string, region string, cost_center string, valid_from date",
    )
    got = {r.unit_code: r.change_type for r in detect_changes(incoming, current, ["unit_code"], TRACKED).collect()}
    assert got == {"A": "unchanged", "B": "changed", "C": "new"}


def test_application_order_can_invert_ranges(spark):
    # The 09-01 extract is applied after the 09-29 one, as it landed.
    rows = spark.createDataFrame(
        [
            ("A", "n", "r", "c1", D(2025, 8, 4), 1),
            ("A", "n", "r", "c3", D(2025, 9, 29), 2),
            ("A", "n", "r", "c2", D(2025, 9, 1), 3),
        ],
        SNAPSHOT_SCHEMA + ", applied int",
    )
    h = sorted(history_in_application_order(rows, ["unit_code"], TRACKED, "applied").collect(), key=lambda r: r.valid_from)
    by_start = {r.valid_from: r for r in h}
    assert by_start[D(2025, 9, 29)].valid_to == D(2025, 8, 31)
    audit = audit_history(spark.createDataFrame(h), ["unit_code"]).first()
    assert audit.inverted == 1


def test_audit_counts_gaps_and_overlaps(spark):
    h = spark.createDataFrame(
        [
            ("A", D(2025, 1, 1), D(2025, 1, 10), False),
            ("A", D(2025, 1, 15), D(2025, 1, 20), False),
            ("A", D(2025, 1, 18), None, True),
            ("B", D(2025, 1, 1), None, True),
            ("B", D(2025, 2, 1), None, True),
        ],
        "unit_code string, valid_from date, valid_to date, is_current boolean",
    )
    got = {r.unit_code: (r.versions, r.current_versions, r.gaps, r.overlaps, r.inverted) for r in audit_history(h, ["unit_code"]).collect()}
    assert got == {"A": (3, 1, 1, 1, 0), "B": (2, 2, 0, 1, 0)}


def test_missing_dates_are_calendar_days_without_any_row(spark):
    df = spark.createDataFrame([(D(2025, 1, 1),), (D(2025, 1, 3),)], "d date")
    assert [r[0] for r in missing_dates(df, "d", "2025-01-01", "2025-01-04").orderBy("missing_date").collect()] == [
        D(2025, 1, 2),
        D(2025, 1, 4),
    ]


def test_money_sum_is_exact_and_zero_when_all_null(spark):
    df = spark.createDataFrame([("a", 0.1), ("a", 0.2), ("b", None)], "k string, v double")
    got = {r.k: str(r.s) for r in df.groupBy("k").agg(money_sum("v").alias("s")).collect()}
    assert got == {"a": "0.30", "b": "0.00"}


def test_label_normalisation_folds_case_space_and_unicode_form(spark):
    import unicodedata

    decomposed = unicodedata.normalize("NFD", "São Paulo/SP")
    df = spark.createDataFrame([(decomposed + " ",), ("SÃO PAULO/SP",), ("São Paulo/SP",), (None,)], "c string")
    got = [r[0] for r in df.select(normalize_label("c")).collect()]
    assert got[:3] == ["são paulo/sp"] * 3 and got[3] is None


def test_dedup_latest_prefers_latest_then_tie_break(spark):
    df = spark.createDataFrame([("k", 1, "a"), ("k", 2, "b"), ("k", 2, "c")], "k string, t int, f string")
    assert dedup_latest(df, ["k"], "t", ["f"]).first().f == "b"


@pytest.mark.parametrize("content", ["", "unit_code,unit_name,region,cost_center,snapshot_date\n"])
def test_empty_or_header_only_csv_gives_no_rows(spark, scratch_dir, content):
    from tessera.sources.csv_files import UNIT_CSV_SCHEMA, read_csv_typed

    path = f"{scratch_dir}/dim_unit_snapshot-2025_01_06.csv"
    with open(path, "w") as fh:
        fh.write(content)
    assert read_csv_typed(spark, path, UNIT_CSV_SCHEMA).count() == 0


def test_codes_keep_leading_zeros_with_hints(spark, scratch_dir):
    from tessera.sources.csv_files import read_with_hints

    path = f"{scratch_dir}/t.csv"
    with open(path, "w") as fh:
        fh.write("unit_code,fare_value\n01001,12.5\n00002,3\n")
    df = read_with_hints(spark, path)
    assert sorted(r.unit_code for r in df.collect()) == ["00002", "01001"]
    assert dict(df.dtypes)["fare_value"] == "double"


def test_fact_keeps_one_row_per_trip_at_scale(spark, data_dir):
    from tessera.plans.trips import fact_frame, silver_trip_frame

    fact = fact_frame(spark, data_dir)
    assert fact.count() == silver_trip_frame(spark, data_dir).count() == fact.select("trip_uuid").distinct().count()
    assert fact.filter(F.col("sk_unit").isNotNull()).count() > 0


def test_compare_counts_matches_null_keys(spark):
    from tessera.operators.checks import compare_counts

    first = spark.createDataFrame([("A", 2), (None, 10)], "unit_code string, n bigint")
    second = spark.createDataFrame([("A", 2), (None, 10), ("B", 1)], "unit_code string, n bigint")
    got = {r.unit_code: (r.versions_first, r.versions_second, r.differs) for r in compare_counts(first, second, ["unit_code"]).collect()}
    assert got == {"A": (2, 2, False), None: (10, 10, False), "B": (None, 1, True)}


def test_merge_update_matched_changes_only_matched_rows(spark):
    from tessera.operators.joins import merge_update_matched

    target = spark.createDataFrame([(1, "A", None, True), (2, "B", None, True)], "sk bigint, k string, valid_to date, cur boolean")
    keys = spark.createDataFrame([(2,)], "sk bigint")
    out = merge_update_matched(target, keys, ["sk"], {"valid_to": F.lit(D(2025, 1, 31)), "cur": F.lit(False)})
    got = {r.sk: (r.valid_to, r.cur) for r in out.collect()}
    assert got == {1: (None, True), 2: (D(2025, 1, 31), False)}


def test_csv_text_is_read_exactly_as_written(spark, scratch_dir):
    from tessera.sources.csv_files import UNIT_CSV_SCHEMA, read_csv_typed

    path = f"{scratch_dir}/dim_unit_snapshot-2025_02_03.csv"
    with open(path, "w", encoding="utf-8") as fh:
        fh.write('unit_code,unit_name,region,cost_center,snapshot_date\n')
        fh.write('00001002,Polo Cônde ,  Regional Sul,"CC-1, old",2025-02-03\n')
        fh.write('00001003,"Name ""quoted""",R,,not-a-date\n')
    rows = sorted(read_csv_typed(spark, path, UNIT_CSV_SCHEMA).collect())
    assert (rows[0].unit_name, rows[0].region, rows[0].cost_center) == ("Polo Cônde ", "  Regional Sul", "CC-1, old")
    assert (rows[1].unit_name, rows[1].cost_center, rows[1].snapshot_date) == ('Name "quoted"', None, None)


def test_small_operators_on_snapshots(spark):
    from tessera.operators.aggregates import has_changes, list_snapshots, row_count, snapshot_dates, versions_per_key
    from tessera.operators.cleanse import conform, current_versions, snapshot_at

    snaps = spark.createDataFrame(
        [("B", "n", "r", "c", D(2025, 2, 1)), ("A", "n", "r", "c", D(2025, 2, 1)), ("A", "n", "r", "c2", D(2025, 1, 1))],
        SNAPSHOT_SCHEMA,
    )
    assert sorted(r[0] for r in snapshot_dates(snaps).collect()) == [D(2025, 1, 1), D(2025, 2, 1)]
    assert row_count(snaps).first().rows == 3
    assert [r.unit_code for r in snapshot_at(snaps, "2025-02-01").orderBy("unit_code").collect()] == ["A", "B"]
    assert [(r.unit_code, r.snapshot_date) for r in list_snapshots(snaps, ["unit_code"]).collect()] == [
        ("A", D(2025, 1, 1)), ("A", D(2025, 2, 1)), ("B", D(2025, 2, 1))
    ]
    history = build_history(snaps, ["unit_code"], TRACKED)
    assert {r.unit_code: r.versions for r in versions_per_key(history, ["unit_code"]).collect()} == {"A": 2, "B": 1}
    assert sorted(r.unit_code for r in current_versions(history).collect()) == ["A", "B"]
    shaped = conform(history, {"code": "unit_code", "valid_to": F.lit(None).cast("date")})
    assert shaped.columns == ["code", "valid_to"] and dict(shaped.dtypes)["valid_to"] == "date"
    assert has_changes(snaps) and not has_changes(snaps.limit(0))


def test_one_unit_filter_reaches_the_scan(spark, data_dir):
    from tessera.plans.dimension import unit_cost_center_timeline

    spark.catalog.clearCache()
    lines = unit_cost_center_timeline(spark, data_dir)._jdf.queryExecution().executedPlan().toString().split("\n")
    scan = next(i for i, line in enumerate(lines) if "FileScan" in line and "unit_snapshots" in line)
    # The filter sits directly on the scan, below the dedup and history windows that partition by unit.
    assert "Filter" in lines[scan - 1] and "= 00001001)" in lines[scan - 1]
    assert any("Window" in line for line in lines[:scan])


def test_fact_plan_reads_only_needed_columns_and_broadcasts_versions(spark, data_dir):
    from tessera.plans.spend import cost_center_daily_spend

    spark.catalog.clearCache()
    plan = cost_center_daily_spend(spark, data_dir)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "NestedLoopJoin" not in plan
    unit_scan = [line for line in plan.split("\n") if "unit_snapshots.parquet" in line][0]
    assert "ReadSchema: struct<unit_code:string,unit_name:string,region:string,cost_center:string,snapshot_date:date" in unit_scan


def test_only_keys_that_may_repeat_are_compared(spark):
    """Made-up keys: a tenth of them come twice."""
    keys = [(f"k{i}",) for i in range(5000)]
    frame = spark.createDataFrame(keys + keys[::10] + [(None,)], "key string").repartition(4)
    kept = [row.key for row in frame.filter(maybe_repeated(frame, "key")).collect()]
    assert all(kept.count(key) == 2 for (key,) in keys[::10])
    assert len(kept) < 1000 + 0.1 * len(keys)


def test_trips_delivered_once_are_kept_without_comparison(spark):
    """Made-up trips: some come again later, some twice in one file, some without id or pickup."""
    trips = [(f"t{i}", dt.datetime(2025, 1, 1 + i % 9), 1.0 * i, "a.csv", dt.datetime(2025, 2, 1)) for i in range(300)]
    again = [(key, at, fare + 1, "b.csv", dt.datetime(2025, 2, 2)) for key, at, fare, *_ in trips[::7]]
    broken = [(None, *trips[0][1:]), ("t999", None, *trips[0][2:])]
    schema = "trip_uuid string, pickup_datetime timestamp_ntz, fare_value double, source_file string, landed_at timestamp"
    rows = spark.createDataFrame(trips + trips[::11] + again + broken, schema)
    kept = sorted(latest_deliveries_apart(rows).collect())
    assert kept == sorted(latest_deliveries(rows).collect()) and len(kept) == 300
