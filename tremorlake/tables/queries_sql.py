"""DuckDB reference SQL defining the expected results of this package's queries."""

from tremorlake.sql_fragments import (
    CURRENT_EVENTS,
    HOUR_COLUMNS_SQL,
    VERSIONS,
    hour_partitions_sql,
    epoch_ms,
    nan_to_null,
)

_PARTITION_LIST = HOUR_COLUMNS_SQL.replace(" ", "")

CREATE_TABLE_IF_ABSENT = f"""
SELECT step::INTEGER AS step_no, step > 1 AS table_exists,
       CASE WHEN step >= 4 THEN (SELECT count(*) FROM stored_events) WHEN step > 1 THEN 0 END AS n_rows,
       CASE WHEN step > 1 THEN (SELECT string_agg(column_name, ',' ORDER BY column_name) FROM (DESCRIBE stored_events))
           END AS column_names,
       CASE WHEN step > 1 THEN '{_PARTITION_LIST}' END AS partition_columns
FROM range(1, 6) AS steps(step)
"""

OVERWRITE_WITH_NEW_SCHEMA = f"""
WITH {CURRENT_EVENTS}
SELECT id, time, updated, mag, alert, {hour_partitions_sql("time")}
FROM current_events WHERE mag >= 2.5 AND time >= {epoch_ms("2024-01-01")}
"""

APPEND_WITH_SCHEMA_MERGE = f"""
WITH {VERSIONS}
SELECT id, time, {nan_to_null("mag")} AS mag, NULL AS alert, NULL AS rms, {nan_to_null("dmin")} AS dmin, {HOUR_COLUMNS_SQL}, extracted_at
FROM stored_events
UNION ALL
SELECT id, time, mag, alert, rms, NULL, {hour_partitions_sql("time")}, '2024-01-06T06:00:00' FROM versions WHERE time IS NOT NULL
"""

DELETE_THEN_INSERT = f"""
WITH {CURRENT_EVENTS}
SELECT id, time, felt, NULL AS alert, {HOUR_COLUMNS_SQL}, extracted_at
FROM stored_events WHERE (felt > 0 OR partition_year = '2023') IS NOT TRUE
UNION ALL
SELECT id, time, felt, alert, {hour_partitions_sql("time")}, '2024-01-06T06:00:00'
FROM current_events WHERE felt IS NOT NULL AND time >= {epoch_ms("2024-01-01")}
"""

_RELOAD = f"""{CURRENT_EVENTS},
batch AS (SELECT id, {hour_partitions_sql("time")} FROM current_events WHERE mag >= 2.5 AND time >= {epoch_ms("2024-01-02")})"""

HOUR_REPLACEMENT_PREVIEW = f"""
WITH {_RELOAD},
old AS (
    SELECT {HOUR_COLUMNS_SQL}, count(*) AS n_old, count(DISTINCT id) FILTER (id NOT IN (SELECT id FROM batch)) AS n_gone
    FROM stored_events GROUP BY ALL),
new AS (SELECT {HOUR_COLUMNS_SQL}, count(*) AS n_new FROM batch GROUP BY ALL)
SELECT {HOUR_COLUMNS_SQL}, coalesce(n_old, 0) AS stored_rows, coalesce(n_new, 0) AS batch_rows,
       CASE WHEN n_new IS NULL THEN 'keep' WHEN n_old IS NULL THEN 'create' ELSE 'replace' END AS effect,
       coalesce(n_new, n_old) AS rows_after, CASE WHEN effect = 'replace' THEN n_gone ELSE 0 END AS ids_dropped
FROM old FULL JOIN new USING ({HOUR_COLUMNS_SQL})
"""

HOUR_REPLACEMENT_LOSSES = f"""
WITH {_RELOAD}
SELECT id, time, updated, {nan_to_null("mag")} AS mag, {HOUR_COLUMNS_SQL}, extracted_at
FROM stored_events SEMI JOIN batch USING ({HOUR_COLUMNS_SQL})
WHERE id IS NULL OR id NOT IN (SELECT id FROM batch)
"""

PARTITION_RANGE_READ = f"""
SELECT id, geometry, time, place, {HOUR_COLUMNS_SQL}, extracted_at
FROM stored_events WHERE concat_ws('/', {HOUR_COLUMNS_SQL}) BETWEEN '2023/12/31/18' AND '2024/01/01/05'
"""

TABLE_SUMMARY = f"""
WITH sizes AS (
    SELECT 'events' AS entity, count(*) AS n_rows, '{_PARTITION_LIST}' AS partition_columns,
           count(DISTINCT ({HOUR_COLUMNS_SQL})) AS n_partitions
    FROM stored_events
    UNION ALL SELECT 'catalogs', count(*), '', 0 FROM stored_catalogs
    UNION ALL SELECT 'contributors', count(*), '', 0 FROM stored_contributors),
history AS (
    SELECT entity, run_seq AS table_version, operation AS last_operation,
           max("last_value") OVER (PARTITION BY entity) AS "last_value"
    FROM run_audit WHERE status = 'ok'
    QUALIFY row_number() OVER (PARTITION BY entity ORDER BY run_seq DESC, audit_id DESC) = 1)
SELECT * FROM sizes LEFT JOIN history USING (entity)
"""

GEOJSON_EXPORT = f"""
SELECT {HOUR_COLUMNS_SQL}, page_no, count(*) AS n_features, max(time) AS newest_time, min(time) AS oldest_time
FROM (SELECT *, ((row_number() OVER (PARTITION BY {HOUR_COLUMNS_SQL} ORDER BY time DESC NULLS LAST) - 1) // 20000 + 1)::INTEGER
             AS page_no
      FROM stored_events)
GROUP BY ALL
"""

_SIZES_BY_STATE = " UNION ALL ".join(
    f"SELECT '{state}' AS state, count(*) AS n_rows, count(DISTINCT ({HOUR_COLUMNS_SQL})) AS n_partitions FROM {state}"
    for state in ("stored", "repaired", "replaced", "exchanged")
)

SIZES_AFTER_EACH_WRITE = f"""
WITH {VERSIONS},
messages AS (
    SELECT status, {hour_partitions_sql("time")}, time >= {epoch_ms("2024-01-04")} AS recent FROM versions WHERE time IS NOT NULL),
stored AS (SELECT status, {HOUR_COLUMNS_SQL} FROM stored_events),
repaired AS (
    SELECT status, {hour_partitions_sql("time")} FROM stored_events WHERE time IS NOT NULL
    UNION ALL SELECT status, {HOUR_COLUMNS_SQL} FROM stored_events WHERE time IS NULL),
batch AS (SELECT status, {HOUR_COLUMNS_SQL} FROM messages WHERE recent),
replaced AS (SELECT * FROM batch UNION ALL SELECT * FROM repaired ANTI JOIN batch USING ({HOUR_COLUMNS_SQL})),
exchanged AS (
    SELECT * FROM replaced WHERE status IS DISTINCT FROM 'automatic'
    UNION ALL SELECT status, {HOUR_COLUMNS_SQL} FROM messages WHERE NOT recent),
sizes AS ({_SIZES_BY_STATE})
SELECT step_no, version::BIGINT AS table_version, last_operation,
       coalesce(n_rows, 0) AS n_rows, coalesce(n_partitions, 0) AS n_partitions
FROM (VALUES (1, 0, 'create', NULL), (2, 1, 'append', 'stored'), (3, 2, 'repair', 'repaired'),
             (4, 3, 'replace_partitions', 'replaced'), (5, 4, 'delete_insert', 'exchanged'),
             (6, 5, 'compact', 'exchanged'), (7, 5, 'compact', 'exchanged'), (8, 6, 'overwrite', 'stored'))
    AS steps(step_no, version, last_operation, state)
LEFT JOIN sizes USING (state)
"""
