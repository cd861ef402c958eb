"""Reports over the unit history and the clean unit snapshots, and the single-snapshot SCD2 steps.

The step queries (``snapshot_changes``, ``expire_changed_versions``,
``open_new_versions``, ``assign_unit_keys``) show what applying one incoming
snapshot does to the history as it stood before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.operators.aggregates import key_timeline, list_snapshots, versions_per_key
from tessera.operators.checks import audit_history
from tessera.operators.history import (
    assign_surrogate_keys,
    detect_changes,
    expire_versions,
    history_in_application_order,
    open_versions,
    versions_before,
)
from tessera.operators.joins import point_in_time_join
from tessera.plans.trips import SILVER_TRIPS_SQL, silver_trip_frame
from tessera.plans.units import SILVER_UNIT_SNAPSHOTS_SQL, UNIT_HISTORY_SQL, silver_unit_frame, unit_versions_frame
from tessera.sources.landing import UNIT_ATTRIBUTES, UNIT_KEY, unit_snapshots

# The unit followed by unit_cost_center_timeline.
TIMELINE_UNIT = "00001001"
# The date at which units_as_of shows the dimension.
AS_OF_DATE = "2025-08-15"
# The incoming snapshot applied by the step queries, and the last date applied before it.
INCOMING_DATE = "2025-06-30"
APPLIED_THROUGH = "2025-06-02"

# Reference SQL (DuckDB) for the reports below.
VERSIONS_PER_UNIT_SQL = f"""
SELECT unit_code, count(*) AS versions FROM ({UNIT_HISTORY_SQL}) AS h GROUP BY unit_code
"""

CURRENT_UNITS_SQL = f"""
SELECT unit_code, unit_name, region, cost_center, valid_from FROM ({UNIT_HISTORY_SQL}) AS h WHERE is_current
"""

UNITS_AS_OF_SQL = f"""
SELECT unit_code, unit_name, region, cost_center, valid_from FROM ({UNIT_HISTORY_SQL}) AS h
WHERE valid_from <= DATE '{AS_OF_DATE}' AND (valid_to IS NULL OR valid_to >= DATE '{AS_OF_DATE}')
"""

UNIT_COST_CENTER_TIMELINE_SQL = f"""
SELECT snapshot_date, cost_center, unit_name, region FROM ({SILVER_UNIT_SNAPSHOTS_SQL}) AS s
WHERE unit_code = '{TIMELINE_UNIT}'
"""

LIST_UNIT_SNAPSHOTS_SQL = f"""
SELECT unit_code, cost_center, snapshot_date FROM ({SILVER_UNIT_SNAPSHOTS_SQL}) AS s ORDER BY unit_code, snapshot_date
"""

HISTORY_NEIGHBOURS_SQL = f"""
SELECT *, lag(unit_name) OVER w AS prev_name, lag(region) OVER w AS prev_region,
       lag(cost_center) OVER w AS prev_cc, lag(valid_from) OVER w AS prev_from,
       lag(unit_name, 2) OVER w AS prev2_name, lag(region, 2) OVER w AS prev2_region,
       lag(cost_center, 2) OVER w AS prev2_cc, row_number() OVER w AS position
FROM ({UNIT_HISTORY_SQL}) AS h
WINDOW w AS (PARTITION BY unit_code ORDER BY valid_from)
"""

COST_CENTER_TRANSFERS_SQL = f"""
SELECT unit_code, valid_from AS change_date, prev_cc AS old_cost_center, cost_center AS new_cost_center
FROM ({HISTORY_NEIGHBOURS_SQL}) AS n WHERE position > 1 AND prev_cc IS DISTINCT FROM cost_center
"""

UNIT_REORGANIZATIONS_SQL = f"""
SELECT unit_code, valid_from AS change_date, prev_name AS old_name, unit_name AS new_name,
       prev_region AS old_region, region AS new_region
FROM ({HISTORY_NEIGHBOURS_SQL}) AS n
WHERE position > 1 AND prev_name IS DISTINCT FROM unit_name AND prev_region IS DISTINCT FROM region
"""

REVERTED_CHANGES_SQL = f"""
SELECT unit_code, valid_from, prev_from AS reverted_from
FROM ({HISTORY_NEIGHBOURS_SQL}) AS n
WHERE position > 2 AND prev2_name IS NOT DISTINCT FROM unit_name AND prev2_region IS NOT DISTINCT FROM region
  AND prev2_cc IS NOT DISTINCT FROM cost_center
"""

HISTORY_AUDIT_SQL = f"""
WITH n AS (
  SELECT *, lead(valid_from) OVER (PARTITION BY unit_code ORDER BY valid_from) AS next_from
  FROM ({UNIT_HISTORY_SQL}) AS h
)
SELECT unit_code, count(*) AS versions, count(*) FILTER (WHERE is_current) AS current_versions,
       count(*) FILTER (WHERE next_from IS NOT NULL AND valid_to IS NOT NULL AND next_from > valid_to + 1) AS gaps,
       count(*) FILTER (WHERE next_from IS NOT NULL AND (valid_to IS NULL OR next_from <= valid_to)) AS overlaps,
       count(*) FILTER (WHERE valid_to < valid_from) AS inverted
FROM n GROUP BY unit_code
"""

VANISHED_UNITS_SQL = f"""
WITH s AS ({SILVER_UNIT_SNAPSHOTS_SQL}),
latest AS (SELECT max(snapshot_date) AS d FROM s)
SELECT h.unit_code, (SELECT max(snapshot_date) FROM s WHERE s.unit_code = h.unit_code) AS last_seen
FROM ({UNIT_HISTORY_SQL}) AS h
WHERE h.is_current
  AND NOT EXISTS (SELECT 1 FROM s, latest WHERE s.unit_code = h.unit_code AND s.snapshot_date = latest.d)
"""

SNAPSHOT_DIFFS_SQL = f"""
WITH s AS ({SILVER_UNIT_SNAPSHOTS_SQL}),
dates AS (SELECT snapshot_date, lag(snapshot_date) OVER (ORDER BY snapshot_date) AS previous_date
          FROM (SELECT DISTINCT snapshot_date FROM s) AS d),
cur AS (SELECT s.*, dates.previous_date FROM s JOIN dates USING (snapshot_date)),
prev AS (SELECT s.*, dates.snapshot_date AS next_date FROM s JOIN dates ON s.snapshot_date = dates.previous_date),
paired AS (
  SELECT coalesce(cur.snapshot_date, prev.next_date) AS d, cur.unit_code AS cur_code, prev.unit_code AS prev_code,
         cur.unit_name IS DISTINCT FROM prev.unit_name OR cur.region IS DISTINCT FROM prev.region
           OR cur.cost_center IS DISTINCT FROM prev.cost_center AS differs
  FROM cur FULL OUTER JOIN prev ON cur.unit_code = prev.unit_code AND cur.snapshot_date = prev.next_date
)
SELECT dates.snapshot_date, dates.previous_date,
       count(*) FILTER (WHERE cur_code IS NOT NULL AND prev_code IS NULL) AS added,
       count(*) FILTER (WHERE cur_code IS NULL AND prev_code IS NOT NULL) AS removed,
       count(*) FILTER (WHERE cur_code IS NOT NULL AND prev_code IS NOT NULL AND differs) AS changed,
       count(*) FILTER (WHERE cur_code IS NOT NULL AND prev_code IS NOT NULL AND NOT differs) AS unchanged
FROM dates LEFT JOIN paired ON paired.d = dates.snapshot_date
GROUP BY 1, 2
"""

# The current versions as of the last applied date, and the incoming clean snapshot.
INCOMING_SQL = f"""
WITH h AS ({UNIT_HISTORY_SQL}),
cur AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY unit_code ORDER BY valid_from DESC) AS rn
                 FROM h WHERE valid_from <= DATE '{APPLIED_THROUGH}') AS r WHERE rn = 1
),
inc AS (SELECT * FROM ({SILVER_UNIT_SNAPSHOTS_SQL}) AS s WHERE snapshot_date = DATE '{INCOMING_DATE}')
SELECT inc.unit_code, inc.unit_name, inc.region, inc.cost_center,
       cur.unit_code AS cur_code, cur.unit_name AS cur_name, cur.region AS cur_region,
       cur.cost_center AS cur_cc, cur.valid_from AS cur_from,
       CASE WHEN cur.unit_code IS NULL THEN 'new'
            WHEN inc.unit_name IS DISTINCT FROM cur.unit_name OR inc.region IS DISTINCT FROM cur.region
              OR inc.cost_center IS DISTINCT FROM cur.cost_center THEN 'changed'
            ELSE 'unchanged' END AS change_type
FROM inc LEFT JOIN cur ON inc.unit_code = cur.unit_code
"""

SNAPSHOT_CHANGES_SQL = f"""
SELECT unit_code, change_type FROM ({INCOMING_SQL}) AS c
"""

EXPIRE_CHANGED_VERSIONS_SQL = f"""
SELECT cur_code AS unit_code, cur_from AS valid_from, cur_name AS unit_name, cur_region AS region,
       cur_cc AS cost_center, CAST(DATE '{INCOMING_DATE}' - 1 AS DATE) AS valid_to, false AS is_current
FROM ({INCOMING_SQL}) AS c WHERE change_type = 'changed'
"""

OPEN_NEW_VERSIONS_SQL = f"""
SELECT unit_code, unit_name, region, cost_center,
       sha256(concat_ws('||', unit_name, region, cost_center)) AS content_hash,
       DATE '{INCOMING_DATE}' AS valid_from, CAST(NULL AS DATE) AS valid_to, true AS is_current
FROM ({INCOMING_SQL}) AS c WHERE change_type IN ('new', 'changed')
"""

ASSIGN_UNIT_KEYS_SQL = f"""
WITH stored AS (
  SELECT unit_code, valid_from, CAST(row_number() OVER (ORDER BY valid_from, unit_code) AS BIGINT) AS sk_unit
  FROM ({UNIT_HISTORY_SQL}) AS h WHERE valid_from <= DATE '{APPLIED_THROUGH}'
),
new AS (SELECT unit_code, valid_from FROM ({OPEN_NEW_VERSIONS_SQL}) AS o)
SELECT unit_code, valid_from, sk_unit FROM stored
UNION ALL
SELECT unit_code, valid_from,
       CAST((SELECT coalesce(max(sk_unit), 0) FROM stored) + row_number() OVER (ORDER BY valid_from, unit_code) AS BIGINT)
FROM new
"""

LANDING_ORDER_HISTORY_SQL = f"""
WITH s AS ({SILVER_UNIT_SNAPSHOTS_SQL}),
landing AS (SELECT snapshot_date, min(landed_at) AS applied_at FROM unit_snapshots
            WHERE snapshot_date IS NOT NULL GROUP BY snapshot_date),
hashed AS (SELECT s.*, l.applied_at, sha256(concat_ws('||', unit_name, region, cost_center)) AS content_hash
           FROM s JOIN landing AS l USING (snapshot_date)),
marked AS (SELECT *, row_number() OVER w AS pos, lag(content_hash) OVER w AS prev_hash
           FROM hashed WINDOW w AS (PARTITION BY unit_code ORDER BY applied_at, snapshot_date)),
points AS (SELECT unit_code, unit_name, region, cost_center, snapshot_date AS valid_from, applied_at
           FROM marked WHERE pos = 1 OR prev_hash IS DISTINCT FROM content_hash),
closed AS (SELECT *, lead(valid_from) OVER (PARTITION BY unit_code ORDER BY applied_at, valid_from) AS next_from
           FROM points)
SELECT CAST(row_number() OVER (ORDER BY valid_from, unit_code) AS BIGINT) AS sk_unit, unit_code, unit_name,
       region, cost_center, valid_from, CAST(next_from - 1 AS DATE) AS valid_to, next_from IS NULL AS is_current
FROM closed
"""

FACT_MULTIPLICITY_CHECK_SQL = f"""
WITH t AS ({SILVER_TRIPS_SQL}), h AS ({LANDING_ORDER_HISTORY_SQL})
SELECT t.trip_uuid, t.unit_code, t.event_date, count(*) AS matches
FROM t JOIN h ON t.unit_code = h.unit_code AND t.event_date >= h.valid_from
 AND t.event_date <= coalesce(h.valid_to, DATE '9999-12-31')
GROUP BY 1, 2, 3 HAVING count(*) > 1
"""


def versions_per_unit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of history versions of each unit."""
    return versions_per_key(unit_versions_frame(spark, data_dir), [UNIT_KEY])


def current_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each unit's open version; units that left later snapshots keep their last attributes."""
    return unit_versions_frame(spark, data_dir).filter(F.col("is_current")).select(
        UNIT_KEY, *UNIT_ATTRIBUTES, "valid_from"
    )


def units_as_of(spark: SparkSession, data_dir: str, date: str = AS_OF_DATE) -> DataFrame:
    """The unit dimension as it stood on ``date`` (both bounds inclusive)."""
    d = F.lit(date).cast("date")
    history = unit_versions_frame(spark, data_dir)
    in_force = (F.col("valid_from") <= d) & (F.col("valid_to").isNull() | (F.col("valid_to") >= d))
    return history.filter(in_force).select(UNIT_KEY, *UNIT_ATTRIBUTES, "valid_from")


def unit_cost_center_timeline(spark: SparkSession, data_dir: str, unit_code: str = TIMELINE_UNIT) -> DataFrame:
    """One unit's cost centre, name and region across its clean snapshots, in date order."""
    return key_timeline(silver_unit_frame(spark, data_dir), UNIT_KEY, unit_code, ["cost_center", "unit_name", "region"])


def list_unit_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every unit's cost centre across all clean snapshots, by unit, then date."""
    snapshots = silver_unit_frame(spark, data_dir).select("unit_code", "cost_center", "snapshot_date")
    return list_snapshots(snapshots, ["unit_code"])


def _with_neighbours(history: DataFrame) -> DataFrame:
    w = Window.partitionBy(UNIT_KEY).orderBy("valid_from")
    out = history.withColumn("__position", F.row_number().over(w)).withColumn(
        "__prev_from", F.lag("valid_from").over(w)
    )
    for c in UNIT_ATTRIBUTES:
        out = out.withColumn(f"__prev_{c}", F.lag(c).over(w)).withColumn(f"__prev2_{c}", F.lag(c, 2).over(w))
    return out


def _differs(c: str, prefix: str = "__prev_"):
    return ~F.col(c).eqNullSafe(F.col(f"{prefix}{c}"))


def cost_center_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every change of a unit's owning cost centre, effective on the new version's start."""
    n = _with_neighbours(unit_versions_frame(spark, data_dir))
    return n.filter((F.col("__position") > 1) & _differs("cost_center")).select(
        UNIT_KEY,
        F.col("valid_from").alias("change_date"),
        F.col("__prev_cost_center").alias("old_cost_center"),
        F.col("cost_center").alias("new_cost_center"),
    )


def unit_reorganizations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Versions whose name and region both changed from the previous version."""
    n = _with_neighbours(unit_versions_frame(spark, data_dir))
    return n.filter((F.col("__position") > 1) & _differs("unit_name") & _differs("region")).select(
        UNIT_KEY,
        F.col("valid_from").alias("change_date"),
        F.col("__prev_unit_name").alias("old_name"),
        F.col("unit_name").alias("new_name"),
        F.col("__prev_region").alias("old_region"),
        F.col("region").alias("new_region"),
    )


def reverted_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Versions identical to the version two positions earlier: a change that was undone."""
    n = _with_neighbours(unit_versions_frame(spark, data_dir))
    same = (F.col("__position") > 2)
    for c in UNIT_ATTRIBUTES:
        same = same & ~_differs(c, "__prev2_")
    return n.filter(same).select(UNIT_KEY, "valid_from", F.col("__prev_from").alias("reverted_from"))


def history_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per unit: versions, current versions, gaps, overlaps and inverted bounds (sound: 1, 0, 0, 0)."""
    return audit_history(unit_versions_frame(spark, data_dir), [UNIT_KEY])


def vanished_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units still current although the latest clean snapshot no longer lists them."""
    silver = silver_unit_frame(spark, data_dir)
    per_unit = silver.groupBy(UNIT_KEY).agg(F.max("snapshot_date").alias("last_seen"))
    latest = per_unit.agg(F.max("last_seen").alias("__latest"))
    current = unit_versions_frame(spark, data_dir).filter(F.col("is_current")).select(UNIT_KEY)
    # A unit is listed at the latest date exactly when its own last snapshot is that date.
    seen = per_unit.join(latest, F.col("last_seen") == F.col("__latest"), "left")
    return current.join(seen, UNIT_KEY).filter(F.col("__latest").isNull()).select(UNIT_KEY, "last_seen")


def snapshot_diffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each clean snapshot against the previous one: units added, removed, changed and unchanged.

    Rows of the previous snapshot are re-dated to the following snapshot date
    and full-outer-joined on (unit, date), so each comparison is a balanced
    equi-join; the date list itself is one row per snapshot date.
    """
    silver = silver_unit_frame(spark, data_dir)
    dates = silver.select("snapshot_date").distinct()
    dates = dates.withColumn("previous_date", F.lag("snapshot_date").over(Window.orderBy("snapshot_date")))
    cur = silver.select(UNIT_KEY, "snapshot_date", *[F.col(c).alias(f"cur_{c}") for c in UNIT_ATTRIBUTES])
    prev = silver.join(dates.select(F.col("previous_date").alias("snapshot_date"),
                                    F.col("snapshot_date").alias("next_date")), "snapshot_date").select(
        UNIT_KEY, F.col("next_date").alias("snapshot_date"),
        F.lit(True).alias("in_prev"), *[F.col(c).alias(f"prev_{c}") for c in UNIT_ATTRIBUTES],
    )
    cur = cur.withColumn("in_cur", F.lit(True))
    paired = cur.join(prev, [UNIT_KEY, "snapshot_date"], "full_outer")
    both = F.col("in_cur").isNotNull() & F.col("in_prev").isNotNull()
    changed = F.lit(False)
    for c in UNIT_ATTRIBUTES:
        changed = changed | ~F.col(f"cur_{c}").eqNullSafe(F.col(f"prev_{c}"))
    counts = paired.groupBy("snapshot_date").agg(
        F.count_if(F.col("in_cur").isNotNull() & F.col("in_prev").isNull()).alias("added"),
        F.count_if(F.col("in_cur").isNull() & F.col("in_prev").isNotNull()).alias("removed"),
        F.count_if(both & changed).alias("changed"),
        F.count_if(both & ~changed).alias("unchanged"),
    )
    return dates.join(counts, "snapshot_date", "left").select(
        "snapshot_date", "previous_date",
        *[F.coalesce(F.col(c), F.lit(0).cast("bigint")).alias(c) for c in ["added", "removed", "changed", "unchanged"]],
    )


def _incoming_changes(spark: SparkSession, data_dir: str, incoming: str, applied_through: str) -> DataFrame:
    history = unit_versions_frame(spark, data_dir)
    current = versions_before(history, [UNIT_KEY], applied_through).select(UNIT_KEY, *UNIT_ATTRIBUTES, "valid_from")
    snapshot = silver_unit_frame(spark, data_dir).filter(F.col("snapshot_date") == F.lit(incoming).cast("date"))
    return detect_changes(snapshot.select(UNIT_KEY, *UNIT_ATTRIBUTES), current, [UNIT_KEY], UNIT_ATTRIBUTES)


def snapshot_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each unit of the incoming snapshot classified new, changed or unchanged against its current version."""
    return _incoming_changes(spark, data_dir, INCOMING_DATE, APPLIED_THROUGH).select(UNIT_KEY, "change_type")


def expire_changed_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current versions of changed units, closed the day before the incoming snapshot."""
    changes = _incoming_changes(spark, data_dir, INCOMING_DATE, APPLIED_THROUGH)
    return expire_versions(changes, [UNIT_KEY], UNIT_ATTRIBUTES, INCOMING_DATE).select(
        UNIT_KEY, "valid_from", *UNIT_ATTRIBUTES, "valid_to", "is_current"
    )


def open_new_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """A current version, starting on the incoming date, for every new or changed unit."""
    changes = _incoming_changes(spark, data_dir, INCOMING_DATE, APPLIED_THROUGH)
    return open_versions(changes, [UNIT_KEY], UNIT_ATTRIBUTES, INCOMING_DATE)


def assign_unit_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Surrogate keys for the stored versions and the newly opened ones.

    Stored versions (starting on or before the last applied date) are keyed
    1, 2, ... in (valid_from, unit_code) order; new versions are numbered
    above the stored maximum, so no stored key changes.
    """
    history = unit_versions_frame(spark, data_dir)
    through = F.lit(APPLIED_THROUGH).cast("date")
    stored = assign_surrogate_keys(
        history.filter(F.col("valid_from") <= through).select(UNIT_KEY, "valid_from"), "valid_from", [UNIT_KEY], "sk_unit"
    )
    stored_max = stored.agg(F.max("sk_unit")).first()[0] or 0
    new = open_new_versions(spark, data_dir).select(UNIT_KEY, "valid_from")
    keyed_new = assign_surrogate_keys(new, "valid_from", [UNIT_KEY], "sk_unit", start_after=stored_max)
    return stored.unionByName(keyed_new).select(UNIT_KEY, "valid_from", "sk_unit")


def landing_order_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """History left by applying clean snapshot dates in landing order, with no out-of-order guard.

    A date's landing time is the earliest ``landed_at`` among its delivered
    rows; the ordering table has one row per snapshot date.
    """
    landing = (
        unit_snapshots(spark, data_dir)
        .filter(F.col("snapshot_date").isNotNull())
        .groupBy("snapshot_date")
        .agg(F.min("landed_at").alias("__applied_at"))
    )
    silver = silver_unit_frame(spark, data_dir).join(landing, "snapshot_date")
    history = history_in_application_order(silver, [UNIT_KEY], UNIT_ATTRIBUTES, "__applied_at")
    keyed = assign_surrogate_keys(history, "valid_from", [UNIT_KEY], "sk_unit")
    return keyed.select("sk_unit", UNIT_KEY, *UNIT_ATTRIBUTES, "valid_from", "valid_to", "is_current")


def fact_multiplicity_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips that the point-in-time join would multiply against the landing-order history.

    How many versions a trip matches depends only on (unit_code,
    event_date), so the range join runs over those distinct pairs and the
    multiplied pairs are joined back to the trips.
    """
    trips = silver_trip_frame(spark, data_dir).select("trip_uuid", UNIT_KEY, "event_date")
    pairs = trips.select(UNIT_KEY, "event_date").distinct()
    versions = landing_order_history(spark, data_dir).select(UNIT_KEY, "valid_from", "valid_to")
    matched = point_in_time_join(pairs, versions, [UNIT_KEY], "event_date", how="inner")
    multiplied = matched.groupBy(UNIT_KEY, "event_date").agg(F.count(F.lit(1)).alias("matches")).filter(
        F.col("matches") > 1
    )
    return trips.join(multiplied, [UNIT_KEY, "event_date"]).select("trip_uuid", UNIT_KEY, "event_date", "matches")
