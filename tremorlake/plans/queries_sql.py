"""DuckDB SQL equivalents of this package's queries. JSON output is semantically equal but may be formatted differently."""

from tremorlake.sql_fragments import (
    CURRENT_EVENTS,
    FEATURES,
    HOUR_COLUMNS_SQL,
    VERSIONS,
    current,
    day,
    floor_hour,
    hour_partitions_sql,
    epoch_ms,
    nan_to_null,
    format_timestamp,
)

_RUN = epoch_ms("2024-01-06")
_STORED_CURSOR = (
    """(SELECT max("last_value") FROM ingest_cursors WHERE entity = 'events')"""
)
_COLUMNS = f"id, time, updated, mag, {HOUR_COLUMNS_SQL}, extracted_at"


def _window_start(cursor: str, run_at: str, overlap_hours: int = 0) -> str:
    return f"coalesce({floor_hour(f'nullif({cursor}, 0)')} - {overlap_hours} * 3600000, {run_at} - 86400000)"


def _batch_cte(name: str, start: str, run_at: str) -> str:
    return f"""{current(f"{name}_published", f"published_at <= {run_at}")},
{name} AS MATERIALIZED (
    SELECT *, {hour_partitions_sql("time")}, {format_timestamp(run_at)} AS extracted_at
    FROM {name}_published WHERE mag >= 2.5 AND time BETWEEN {start} AND {run_at})"""


def _overwrite_partitions_cte(name: str, table: str, batch: str) -> str:
    return f"""{name} AS MATERIALIZED (
    SELECT {_COLUMNS} FROM {table} ANTI JOIN {batch} USING ({HOUR_COLUMNS_SQL}) UNION ALL SELECT {_COLUMNS} FROM {batch})"""


HOURLY_EVENT_SUMMARY = f"""
WITH {FEATURES},
newest AS (
    SELECT * FROM features WHERE id IS NOT NULL AND time IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY id ORDER BY updated DESC NULLS LAST, response_id DESC, feature_index DESC) = 1)
SELECT {hour_partitions_sql("time")}, count(*) AS n_events, max(mag) AS max_mag, max(time) AS "last_value"
FROM newest WHERE mag >= 2.5 GROUP BY ALL
"""

EVENTS_FIRST_LOAD = f"""
WITH {VERSIONS}, {_batch_cte("batch", epoch_ms("2024-01-04 06:30:00"), epoch_ms("2024-01-05 06:30:00"))}
SELECT id, CASE WHEN geometry IS NOT NULL THEN to_json(geometry)::VARCHAR END AS geometry,
       time, updated, mag, felt, place, {HOUR_COLUMNS_SQL}, extracted_at, max(time) OVER () AS "last_value"
FROM batch
"""

EVENTS_INCREMENTAL_LOAD = f"""
WITH {VERSIONS}, {_batch_cte("batch", _window_start(_STORED_CURSOR, _RUN), _RUN)}
SELECT *, greatest({_STORED_CURSOR}, (SELECT max(time) FROM batch)) AS "last_value"
FROM (SELECT id, time, updated, mag, alert, {HOUR_COLUMNS_SQL}, extracted_at FROM batch
      UNION ALL
      SELECT id, time, updated, {nan_to_null("mag")}, NULL, {HOUR_COLUMNS_SQL}, extracted_at
      FROM stored_events ANTI JOIN batch USING ({HOUR_COLUMNS_SQL}))
"""

_ATTEMPTS = [epoch_ms(f"2024-01-05 {hour}:00:00") for hour in ("00", "06", "12", "12")]

EVENTS_LOAD_RESTART = f"""
WITH {VERSIONS},
{_batch_cte("batch_1", _window_start(_STORED_CURSOR, _ATTEMPTS[0]), _ATTEMPTS[0])},
{_batch_cte("batch_2", _window_start(_STORED_CURSOR, _ATTEMPTS[1]), _ATTEMPTS[1])},
{_batch_cte("batch_3", _window_start(_STORED_CURSOR, _ATTEMPTS[2]), _ATTEMPTS[2])},
cursor_3 AS (SELECT greatest({_STORED_CURSOR}, max(time)) AS saved FROM batch_3),
{_batch_cte("batch_4", _window_start("(FROM cursor_3)", _ATTEMPTS[3]), _ATTEMPTS[3])},
{_overwrite_partitions_cte("table_2", "stored_events", "batch_2")},
{_overwrite_partitions_cte("table_3", "table_2", "batch_3")},
{_overwrite_partitions_cte("table_4", "table_3", "batch_4")}
SELECT 1 AS attempt, {_window_start(_STORED_CURSOR, _ATTEMPTS[0])} AS window_start, count(*) AS batch_rows,
       (SELECT count(*) FROM stored_events) AS table_rows, {_STORED_CURSOR} AS "last_value" FROM batch_1
UNION ALL
SELECT 2, {_window_start(_STORED_CURSOR, _ATTEMPTS[1])}, count(*), (SELECT count(*) FROM table_2), {_STORED_CURSOR}
FROM batch_2
UNION ALL
SELECT 3, {_window_start(_STORED_CURSOR, _ATTEMPTS[2])}, count(*), (SELECT count(*) FROM table_3), (FROM cursor_3)
FROM batch_3
UNION ALL
SELECT 4, {_window_start("(FROM cursor_3)", _ATTEMPTS[3])}, count(*), (SELECT count(*) FROM table_4),
       greatest((FROM cursor_3), max(time))
FROM batch_4
"""


def _daily_run_cte(run_number: int) -> str:
    run_at = f"({epoch_ms('2023-12-27 00:30:00')} + {run_number} * 86400000::BIGINT)"
    start = f"(SELECT {_window_start('saved', run_at)} FROM cursor_{run_number - 1})"
    return f"""{_batch_cte(f"batch_{run_number}", start, run_at)},
cursor_{run_number} AS MATERIALIZED (SELECT greatest((FROM cursor_{run_number - 1}), max(time)) AS saved FROM batch_{run_number}),
{_overwrite_partitions_cte(f"table_{run_number}", f"table_{run_number - 1}", f"batch_{run_number}")}"""


EVENTS_SCHEDULED_RUNS = f"""
WITH {VERSIONS},
cursor_0 AS (SELECT NULL::BIGINT AS saved),
table_0 AS (SELECT *, {hour_partitions_sql("time")}, '' AS extracted_at FROM versions WHERE false),
{", ".join(map(_daily_run_cte, range(1, 11)))}
SELECT * FROM table_10
"""

EVENTS_BACKFILL = f"""
WITH {CURRENT_EVENTS}
SELECT {day("time")} AS event_day, count(*) AS n_events, count(DISTINCT {floor_hour("time")})::INTEGER AS n_hours,
       min(time) AS first_time, max(time) AS last_time
FROM current_events WHERE mag >= 2.5 AND time < {_RUN} GROUP BY ALL
"""

EVENTS_REBUILD_FROM_RESPONSES = f"""
WITH {FEATURES}
SELECT response_id, feature_index, id, time, mag, {hour_partitions_sql("time")}, {format_timestamp("run_at")} AS extracted_at
FROM features
WHERE time IS NOT NULL AND run_at NOT IN (SELECT run_at FROM documents WHERE NOT usable)
QUALIFY run_at = max(run_at) OVER (PARTITION BY {floor_hour("time")})
"""

PAYLOAD_FILES_LOAD = f"""
WITH {FEATURES},
loaded AS (
    SELECT response_id, count(time) AS n, min(time) AS first_time, max(time) AS last_time
    FROM all_features GROUP BY ALL)
SELECT response_id, document IS NULL AS corrupt, CASE WHEN NOT corrupt THEN len(items) END AS n_features,
       CASE WHEN NOT corrupt THEN coalesce(n, 0) END AS n_loaded, first_time, last_time
FROM documents LEFT JOIN loaded USING (response_id)
WHERE http_status < 400 AND regexp_matches(body, '\\S')
"""

INGESTION_TIME_FALLBACK = f"""
WITH {FEATURES},
routed AS (
    SELECT *, max(time) OVER response AS batch_last_value,
           CASE WHEN NOT bool_or(coalesce(json_exists(props, '$.time'), false)) OVER response THEN 'fallback'
                WHEN time IS NOT NULL THEN 'event_time' ELSE 'rejected' END AS route
    FROM features WINDOW response AS (PARTITION BY response_id))
SELECT response_id, feature_index, route, {hour_partitions_sql("CASE WHEN route = 'fallback' THEN run_at ELSE time END")},
       batch_last_value
FROM routed
"""

PER_CATALOG_CURSOR_ADVANCE = f"""
WITH {VERSIONS},
entities AS (SELECT entity FROM ingest_cursors UNION SELECT catalog_name FROM versions WHERE catalog_name IS NOT NULL),
windows AS (
    SELECT entity, incremental_column, "last_value" AS saved, {_window_start("saved", _RUN)} AS window_start
    FROM entities LEFT JOIN ingest_cursors USING (entity)),
batches AS (
    SELECT entity, message_id, CASE WHEN incremental_column = 'properties.updated' THEN updated ELSE time END AS tracked
    FROM windows JOIN versions ON catalog_name = entity
    WHERE published_at <= {_RUN} AND mag >= 2.5 AND tracked BETWEEN window_start AND {_RUN})
SELECT entity, coalesce(saved, 0) = 0 AS first_run, window_start, count(DISTINCT message_id) AS n_messages,
       greatest(saved, max(tracked)) AS "last_value"
FROM windows LEFT JOIN batches USING (entity) GROUP BY entity, saved, window_start
"""

OTHER_FEED_HOURLY_LOAD = f"""
SELECT {hour_partitions_sql("millis")}, count(*) AS n_rows, max(millis) AS "last_value"
FROM (SELECT epoch_ms(date_trunc('millisecond', ts)) AS millis FROM events WHERE ts IS NOT NULL)
GROUP BY ALL
"""

LATE_DATA_OVERLAP_RELOAD = f"""
WITH {VERSIONS}, {_batch_cte("batch", _window_start(_STORED_CURSOR, _RUN, overlap_hours=72), _RUN)},
known AS (SELECT id, max(updated) AS stored_updated FROM stored_events GROUP BY id),
old AS (SELECT {HOUR_COLUMNS_SQL}, count(*) AS n_old FROM stored_events GROUP BY ALL)
SELECT {HOUR_COLUMNS_SQL}, coalesce(n_old, 0) AS rows_before, count(*) AS rows_after,
       count(*) FILTER (known.id IS NULL) AS n_new,
       count(*) FILTER (known.id IS NOT NULL AND coalesce(updated > stored_updated, updated IS NOT NULL)) AS n_revised
FROM batch LEFT JOIN known ON batch.id = known.id LEFT JOIN old USING ({HOUR_COLUMNS_SQL})
GROUP BY ALL
"""

REQUEST_SLICE_PLAN = f"""
WITH RECURSIVE {CURRENT_EVENTS},
times AS MATERIALIZED (SELECT time FROM current_events WHERE mag >= 2.5),
slices AS (
    SELECT unnest([20000, 100]) AS row_limit, first AS slice_start, first + 86400000 AS slice_end, 0 AS split_depth
    FROM range({epoch_ms("2023-12-27")}, {_RUN}, 86400000) AS days(first)
    UNION ALL
    SELECT row_limit, unnest([slice_start, middle]), unnest([middle, slice_end]), split_depth + 1
    FROM (SELECT *, (slice_start + slice_end) // 2000 * 1000 AS middle FROM slices)
    WHERE slice_end - slice_start > 1000
      AND row_limit <= (SELECT count(*) FROM times WHERE time >= slice_start AND time < slice_end))
SELECT *, n_events >= row_limit AS still_full
FROM (SELECT *, (SELECT count(*) FROM times WHERE time >= slice_start AND time < slice_end) AS n_events FROM slices)
WHERE n_events < row_limit OR slice_end - slice_start <= 1000
"""
