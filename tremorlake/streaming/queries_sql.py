"""DuckDB reference SQL that computes each streaming query's final result from the full input tables."""

from tremorlake.sql_fragments import (
    CURRENT_EVENTS,
    FEATURES,
    VERSIONS,
    current,
    floor_hour,
    hour_partitions_sql,
)

STREAM_EVENTS_UPSERT = f"""
WITH {VERSIONS}, {current("winners", "time IS NOT NULL")}
SELECT id, message_id, time, updated, mag, status, {hour_partitions_sql("time")} FROM winners WHERE mag >= 2.5
"""

STREAM_RESPONSE_INGEST = f"""
WITH {FEATURES}
SELECT {hour_partitions_sql("time")}, count(*) AS n_rows, count(DISTINCT response_id) AS n_responses, max(mag) AS max_mag,
       max(time) AS "last_value"
FROM features WHERE time IS NOT NULL GROUP BY ALL
"""

STREAM_HOURLY_ACTIVITY = f"""
WITH {VERSIONS}
SELECT catalog_name, {floor_hour("time")} AS hour_start, count(DISTINCT message_id) AS n_messages,
       count(DISTINCT message_id) FILTER (published_at - time > 3600000) AS n_late, max(mag) AS max_mag
FROM versions WHERE time IS NOT NULL AND mag >= 2.5 GROUP BY ALL
"""

STREAM_CURSOR_TRACKING = """
SELECT collector_id, entity, max("last_value") FILTER (status = 'ok') AS "last_value",
       coalesce(sum(row_count) FILTER (status = 'ok'), 0)::BIGINT AS rows_written, max(run_seq) AS last_run_seq,
       last(status ORDER BY run_seq, audit_id) AS last_status, max(run_seq) FILTER (status = 'ok') AS last_ok_run_seq
FROM (SELECT DISTINCT * FROM run_audit) GROUP BY collector_id, entity
"""

STREAM_STRONG_EVENT_ALERTS = f"""
WITH {CURRENT_EVENTS},
triggers AS (
    SELECT * FROM versions WHERE mag >= 5
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY published_at, message_id) = 1)
SELECT id, t.published_at AS raised_at, t.mag AS raised_mag,
       EXISTS (FROM stored_catalogs AS s WHERE s.catalog_name = t.catalog_name) AS catalog_listed, c.mag AS current_mag,
       c.mag IS NULL OR c.mag < 5 OR c.status IS NOT DISTINCT FROM 'deleted' AS withdrawn
FROM triggers AS t JOIN current_events AS c USING (id)
"""

STREAM_ACTIVITY_BURSTS = f"""
WITH {VERSIONS},
marked AS (
    SELECT catalog_name, id, time, mag,
           coalesce(time - lag(time) OVER (PARTITION BY catalog_name ORDER BY time) > 1800000, true) AS opens
    FROM versions WHERE id IS NOT NULL AND catalog_name IS NOT NULL AND time IS NOT NULL AND mag >= 2.5),
numbered AS (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY catalog_name ORDER BY time) AS burst FROM marked)
SELECT catalog_name, min(time) AS first_time, max(time) AS last_time,
       count(DISTINCT id) AS n_events, max(mag) AS max_mag
FROM numbered GROUP BY catalog_name, burst HAVING n_events >= 5
"""

STREAM_LANDING_LATENCY = f"""
WITH {VERSIONS}, {FEATURES},
published AS (
    SELECT id, min(published_at) AS first_published_at FROM versions WHERE id IS NOT NULL AND mag >= 2.5 GROUP BY id),
landed AS (SELECT item ->> '$.id' AS id, min(run_at) AS first_landed_at FROM features GROUP BY 1)
SELECT *, first_landed_at - first_published_at AS latency_ms FROM published LEFT JOIN landed USING (id)
"""
