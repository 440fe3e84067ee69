"""DuckDB SQL equivalents of this package's queries. JSON output is semantically equal but may differ in formatting."""

from tremorlake.sql_fragments import (
    CURRENT_EVENTS,
    FEATURES,
    HOUR_COLUMNS_SQL,
    VERSIONS,
    current,
    day,
    hour_partitions_sql,
    json_number,
    json_string,
    epoch_ms,
    nan_to_null,
)

EVENTS_UPSERT_BY_ID = f"""
WITH {VERSIONS}, {current("changes", "time IS NOT NULL")},
applied AS (
    SELECT * FROM changes AS c
    WHERE NOT EXISTS (FROM stored_events AS s WHERE s.id = c.id AND (c.updated IS NULL OR s.updated >= c.updated)))
SELECT id, time, updated, {nan_to_null("mag")} AS mag, status, {HOUR_COLUMNS_SQL}, extracted_at
FROM stored_events ANTI JOIN applied USING (id)
UNION ALL
SELECT id, time, updated, mag, status, {hour_partitions_sql("time")}, '2024-01-06T06:00:00'
FROM applied WHERE mag >= 2.5 AND status IS DISTINCT FROM 'deleted'
"""

STORED_DUPLICATE_CLEANUP = f"""
SELECT id, time, updated, {HOUR_COLUMNS_SQL}, extracted_at, greatest(count(id) OVER (PARTITION BY id) - 1, 0) AS n_removed
FROM stored_events
QUALIFY id IS NULL OR 1 = row_number() OVER (
    PARTITION BY id ORDER BY updated DESC NULLS LAST, extracted_at DESC, time DESC NULLS LAST, [{HOUR_COLUMNS_SQL}] DESC)
"""

SOURCE_TABLE_RECONCILIATION = f"""
WITH {CURRENT_EVENTS},
kept AS (
    SELECT id, count(*) AS n, max(updated) AS stored_updated, max(time) AS stored_time,
           max({nan_to_null("mag")}) AS stored_mag
    FROM stored_events WHERE id IS NOT NULL GROUP BY id)
SELECT id,
       CASE WHEN n IS NULL THEN 'missing' WHEN message_id IS NULL THEN 'unknown' WHEN n > 1 THEN 'duplicated'
            WHEN time IS DISTINCT FROM stored_time OR updated IS DISTINCT FROM stored_updated
                 OR mag IS DISTINCT FROM stored_mag THEN 'stale' END AS finding,
       coalesce(n, 0) AS n_stored, updated AS source_updated, stored_updated
FROM current_events FULL JOIN kept USING (id)
WHERE finding IS NOT NULL
  AND (n IS NOT NULL OR mag >= 2.5 AND time >= {epoch_ms("2023-12-27")} AND time < {epoch_ms("2024-01-04 09:00:00")})
"""

LOST_HOURS_REPAIR = f"""
WITH {CURRENT_EVENTS},
expected AS (
    SELECT id, {hour_partitions_sql("time")} FROM current_events
    WHERE mag >= 2.5 AND time >= {epoch_ms("2023-12-27")} AND time < {epoch_ms("2024-01-04 10:00:00")}),
damaged AS (
    SELECT {HOUR_COLUMNS_SQL}, count(*) AS n_missing FROM expected ANTI JOIN stored_events USING (id, {HOUR_COLUMNS_SQL}) GROUP BY ALL),
old AS (SELECT {HOUR_COLUMNS_SQL}, count(*) AS n_old FROM stored_events GROUP BY ALL)
SELECT {HOUR_COLUMNS_SQL}, n_missing, coalesce(n_old, 0) AS rows_before, count(*) AS rows_after
FROM damaged JOIN expected USING ({HOUR_COLUMNS_SQL}) LEFT JOIN old USING ({HOUR_COLUMNS_SQL}) GROUP BY ALL
"""

LEGACY_GEOMETRY_MIGRATION = f"""
SELECT id, time,
       CASE WHEN geometry = 'None' THEN 'missing' WHEN props IS NULL THEN 'broken' ELSE 'ok' END AS geometry_state,
       props AS geometry_json, {json_number("coordinates[0]")} AS longitude,
       {json_number("coordinates[1]")} AS latitude, {json_number("coordinates[2]")} AS depth_km
FROM (SELECT *, replace(replace(geometry, '''', '"'), 'None', 'null') AS respelt,
             CASE WHEN json_valid(respelt) AND starts_with(respelt, '{{') THEN respelt END AS props
      FROM stored_events)
"""

MISFILED_ROWS_REPAIR = f"""
WITH placed AS (
    SELECT [{HOUR_COLUMNS_SQL}] AS here,
           CASE WHEN time IS NULL THEN here ELSE (SELECT [{HOUR_COLUMNS_SQL}] FROM (SELECT {hour_partitions_sql("time")})) END AS due
    FROM stored_events),
entries AS (
    SELECT here AS hour, 1 AS stood, (here <> due)::INTEGER AS went, 0 AS came FROM placed
    UNION ALL SELECT due, 0, 0, 1 FROM placed WHERE here <> due)
SELECT hour[1] AS partition_year, hour[2] AS partition_month, hour[3] AS partition_day, hour[4] AS partition_hour,
       sum(stood)::BIGINT AS rows_before, sum(went)::BIGINT AS moved_out, sum(came)::BIGINT AS moved_in,
       rows_before - moved_out + moved_in AS rows_after
FROM entries GROUP BY hour HAVING moved_out + moved_in > 0
"""

# `files_before` is omitted because the number of files written by the appends depends on the session.
HOUR_PARTITION_COMPACTION = f"""
WITH {VERSIONS}
SELECT {hour_partitions_sql("time")}, count(DISTINCT {day("published_at")})::INTEGER AS n_appends, count(*) AS n_rows,
       count(DISTINCT message_id) AS n_messages, 1 AS files_after
FROM versions WHERE time IS NOT NULL GROUP BY ALL
"""

RUN_AUDIT_RETENTION = """
SELECT audit_id, collector_id, entity, run_seq, status, "last_value", run_time,
       CASE WHEN run_time >= '2023-12-20T06:00:00' THEN 'recent'
            WHEN status <> 'ok' THEN NULL
            WHEN row_number() OVER (series ORDER BY run_seq DESC, audit_id DESC) = 1 THEN 'last_write'
            WHEN row_number() OVER (series ORDER BY "last_value" DESC NULLS LAST, audit_id DESC) = 1
                 AND "last_value" IS NOT NULL THEN 'cursor' END AS kept_for
FROM (SELECT DISTINCT * FROM run_audit)
WINDOW series AS (PARTITION BY collector_id, entity, status)
QUALIFY kept_for IS NOT NULL
"""

OUTCOMES_OF_QUARANTINED_FEATURES = f"""
WITH {FEATURES},
quarantined AS (
    SELECT response_id, feature_index, run_at, id, {json_string("time")} AS written,
           try_strptime(written, '%Y-%m-%dT%H:%M:%SZ') AS moment,
           CASE WHEN strftime(moment, '%Y-%m-%dT%H:%M:%SZ') = written AND length(written) = 20
                THEN epoch_ms(moment) END AS millis
    FROM features WHERE time IS NULL),
judged AS (
    SELECT *, CASE WHEN id IS NULL OR millis IS NULL THEN 'unresolved'
                   WHEN id IN (SELECT id FROM stored_events) THEN 'already_stored'
                   WHEN row_number() OVER (PARTITION BY id, millis IS NULL
                                           ORDER BY run_at DESC, response_id DESC, feature_index DESC) > 1
                   THEN 'superseded' ELSE 'recovered' END AS outcome
    FROM quarantined)
SELECT response_id, feature_index, id, millis AS time, outcome, {hour_partitions_sql("if(outcome = 'recovered', millis, NULL)")}
FROM judged
"""
