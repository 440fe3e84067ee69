"""DuckDB SQL equivalents of the monitoring queries."""

from tremorlake.sql_fragments import (
    CURRENT_EVENTS,
    DOCUMENTS,
    day,
    floor_hour,
    epoch_ms,
)

FETCH_COVERAGE_GAPS = f"""
WITH {DOCUMENTS},
used AS (
    SELECT collector_id, window_start, window_end, usable AND len(items) >= coalesce(row_limit, 20000) AS cut,
           usable AND NOT cut AS covers
    FROM documents WHERE window_start < window_end),
covered AS (
    SELECT collector_id, window_start, window_end FROM used WHERE covers
    UNION ALL SELECT collector_id, min(window_start), min(window_start) FROM used GROUP BY ALL
    UNION ALL SELECT collector_id, max(window_end), max(window_end) FROM used GROUP BY ALL),
gaps AS (
    SELECT collector_id,
           max(window_end) OVER (PARTITION BY collector_id ORDER BY window_start, window_end
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS gap_start,
           window_start AS gap_end
    FROM covered QUALIFY gap_start < gap_end)
SELECT *, EXISTS (FROM used WHERE used.collector_id = gaps.collector_id AND cut
                  AND window_start < gap_end AND window_end > gap_start) AS truncated
FROM gaps
"""

ENDPOINT_HEALTH_BY_DAY = f"""
SELECT endpoint, {day("run_at")} AS run_day, count(*) AS n_requests,
       count(*) FILTER (http_status IS NULL) AS n_no_response, count(*) FILTER (error = 'timeout') AS n_timeouts,
       count(*) FILTER (http_status >= 400) AS n_http_errors, coalesce(sum(strlen(body)), 0)::BIGINT AS body_bytes,
       list(elapsed_ms ORDER BY elapsed_ms NULLS LAST)[(50 * count(elapsed_ms) + 99) // 100] AS p50_ms,
       list(elapsed_ms ORDER BY elapsed_ms NULLS LAST)[(95 * count(elapsed_ms) + 99) // 100] AS p95_ms
FROM api_responses GROUP BY endpoint, run_day
"""

_LAST_ATTEMPTS = """attempts AS (
    SELECT * FROM run_audit
    QUALIFY row_number() OVER (PARTITION BY collector_id, entity, run_seq ORDER BY audit_id DESC) = 1)"""

RUN_STATUS_ROLLUP = f"""
WITH {_LAST_ATTEMPTS}
SELECT collector_id, run_seq,
       coalesce(max(status) FILTER (entity = 'catalogs'), 'missing') AS catalogs_status,
       coalesce(max(status) FILTER (entity = 'contributors'), 'missing') AS contributors_status,
       coalesce(max(status) FILTER (entity = 'events'), 'missing') AS events_status,
       catalogs_status = 'ok' AND contributors_status = 'ok' AND events_status = 'ok' AS all_ok,
       concat_ws(',', if(catalogs_status = 'ok', NULL, 'catalogs'),
                 if(contributors_status = 'ok', NULL, 'contributors'),
                 if(events_status = 'ok', NULL, 'events')) AS not_ok,
       coalesce(sum(row_count) FILTER (status = 'ok' AND entity IN ('catalogs', 'contributors', 'events')), 0)::BIGINT
           AS rows_written
FROM attempts GROUP BY collector_id, run_seq
"""

FAILURE_STREAKS = f"""
WITH {_LAST_ATTEMPTS},
islands AS (
    SELECT *, lead(run_time) OVER series AS next_time,
           row_number() OVER series
               - row_number() OVER (PARTITION BY collector_id, entity, status ORDER BY run_seq) AS island
    FROM attempts WINDOW series AS (PARTITION BY collector_id, entity ORDER BY run_seq))
SELECT collector_id, entity, min(run_seq) AS first_run_seq, max(run_seq) AS last_run_seq, count(*) AS n_runs,
       first(run_time ORDER BY run_seq) AS failed_since, last(next_time ORDER BY run_seq) AS recovered_at
FROM islands WHERE status = 'failed' GROUP BY collector_id, entity, island
"""

CURSOR_FAULT_AUDIT = """
SELECT audit_id, collector_id, entity, run_seq,
       CASE WHEN "last_value" = 0 AND previous_high > 0 THEN 'reset'
            WHEN "last_value" < previous_high THEN 'moved_back'
            WHEN status <> 'ok' AND (previous_high IS NULL OR previous_high < "last_value") THEN 'saved_without_write'
            END AS fault,
       "last_value", previous_high, "last_value" - previous_high AS shift_ms
FROM (SELECT *, max("last_value") OVER (PARTITION BY collector_id, entity ORDER BY run_seq, audit_id
                                        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS previous_high
      FROM (SELECT DISTINCT * FROM run_audit WHERE "last_value" IS NOT NULL))
WHERE fault IS NOT NULL
"""

LOOKUP_NAME_USAGE = f"""
WITH {CURRENT_EVENTS},
mentions AS (
    SELECT 'catalog' AS kind, catalog_name AS spelling, id FROM current_events
    UNION ALL SELECT 'contributor', unnest(string_split(sources, ',')), id FROM current_events
    UNION ALL SELECT 'catalog', catalog_name, NULL FROM stored_catalogs
    UNION ALL SELECT 'contributor', contributor_name, NULL FROM stored_contributors)
SELECT kind, translate(trim(spelling, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS entry_name,
       count(DISTINCT id) AS n_events,
       CASE WHEN n_events = 0 THEN 'unused' WHEN count(id) = count(*) THEN 'unlisted' ELSE 'ok' END AS usage_state
FROM mentions WHERE entry_name <> '' GROUP BY kind, entry_name
"""

LATE_ARRIVAL_PROFILE = f"""
WITH {CURRENT_EVENTS},
lags AS (
    SELECT catalog_name, first_seen - time AS first_lag, published_at - time AS final_lag,
           unnest([1, 6, 24, 72]) AS overlap_hours
    FROM current_events JOIN (SELECT id, min(published_at) AS first_seen FROM versions GROUP BY id) USING (id)
    WHERE time IS NOT NULL)
SELECT catalog_name, overlap_hours, count(*) AS n_events,
       count(*) FILTER (first_lag > overlap_hours * 3600000) AS n_late,
       count(*) FILTER (first_lag <= overlap_hours * 3600000 AND final_lag > overlap_hours * 3600000) AS n_revised_late,
       (n_late + n_revised_late) / n_events AS missed_share
FROM lags GROUP BY catalog_name, overlap_hours
"""

HOURLY_VOLUME_ANOMALIES = f"""
WITH {CURRENT_EVENTS},
counts AS (SELECT catalog_name, {floor_hour("time")} AS hour_start, count(*) AS n FROM current_events GROUP BY ALL),
grid AS (
    SELECT catalog_name, unnest(range({epoch_ms("2023-12-27")}, {epoch_ms("2024-01-06")}, 3600000)) AS hour_start
    FROM (SELECT DISTINCT catalog_name FROM counts WHERE catalog_name IS NOT NULL))
SELECT catalog_name, hour_start, coalesce(n, 0) AS n_events,
       median(coalesce(n, 0)) OVER (PARTITION BY catalog_name ORDER BY hour_start
                                    ROWS BETWEEN 24 PRECEDING AND 1 PRECEDING) AS baseline,
       CASE WHEN n_events = 0 AND baseline >= 2 THEN 'silent'
            WHEN n_events >= 10 AND n_events > 5 * baseline THEN 'burst' END AS anomaly
FROM grid LEFT JOIN counts USING (catalog_name, hour_start)
QUALIFY hour_start >= {epoch_ms("2023-12-28")}
"""
