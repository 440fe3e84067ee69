"""DuckDB SQL equivalents of this package's queries. JSON output is semantically equal, but formatting may differ."""

from tremorlake.sql_fragments import (
    CURRENT_EVENTS,
    FEATURES,
    JSON_NUMBER_TYPES,
    PROPERTY_VALUES,
    VERSIONS,
    hour_partitions_sql,
    json_string,
    epoch_ms,
    format_timestamp,
)

ENDPOINT_SCAN = f"""
SELECT response_id,
       CASE WHEN endpoint = 'query' THEN concat(
           'query?format=geojson', '&starttime=' || {format_timestamp("window_start")}, '&endtime=' || {format_timestamp("window_end")},
           '&minmagnitude=2.5&orderby=time&limit=', coalesce(row_limit, 20000)) ELSE endpoint END AS request,
       http_status, content_type, error, strlen(body) AS body_bytes, coalesce(http_status < 400, false) AS succeeded
FROM api_responses
"""

EVENTS_EXTRACT = f"""
WITH {FEATURES}
SELECT response_id, feature_index, id,
       nullif(coalesce(props -> '$.geometry', item -> '$.geometry')::VARCHAR, 'null') AS geometry,
       time, updated, mag, {json_string("place")} AS place, {json_string("alert")} AS alert,
       {hour_partitions_sql("time")}, {format_timestamp("run_at")} AS extracted_at
FROM features WHERE time IS NOT NULL
"""

NEWEST_EVENTS_REQUEST = f"""
WITH {CURRENT_EVENTS}
SELECT id, row_number() OVER (ORDER BY time DESC, id)::INTEGER AS row_no, time, mag, place,
       count(*) OVER () AS n_matching
FROM current_events WHERE mag >= 2.5 AND time BETWEEN {epoch_ms("2023-12-28")} AND {epoch_ms("2024-01-06")}
QUALIFY row_no <= 20000
"""

PROPERTY_SCHEMA_DISCOVERY = f"""
WITH {PROPERTY_VALUES}
SELECT property_name,
       count(*) FILTER (kind = 'NULL') AS n_null,
       count(*) FILTER (kind IN ('BIGINT', 'UBIGINT')) AS n_integer,
       count(*) FILTER (kind = 'DOUBLE') AS n_fraction,
       count(*) FILTER (kind = 'VARCHAR') AS n_string,
       count(*) FILTER (kind = 'BOOLEAN') AS n_boolean,
       count(*) FILTER (kind IN ('OBJECT', 'ARRAY')) AS n_nested,
       CASE count(*) - n_null WHEN 0 THEN NULL WHEN n_integer THEN 'bigint' WHEN n_integer + n_fraction THEN 'double'
            WHEN n_boolean THEN 'boolean' WHEN n_nested THEN 'nested' ELSE 'string' END AS column_type,
       min(run_at) AS first_run_at, max(run_at) AS last_run_at
FROM property_values GROUP BY property_name
"""

SCHEMA_DRIFT_BY_RUN = f"""
WITH {PROPERTY_VALUES},
seen AS (
    SELECT run_at, property_name AS column_name, count(*) FILTER (kind <> 'NULL') AS n_filled
    FROM property_values
    WHERE property_name NOT IN ('id', 'geometry', 'extracted_at',
                                'partition_year', 'partition_month', 'partition_day', 'partition_hour')
    GROUP BY ALL),
added AS (SELECT column_name, min(run_at) AS added_at FROM seen WHERE n_filled > 0 GROUP BY ALL),
runs AS (SELECT run_at, count(*) AS n_rows FROM features GROUP BY ALL),
cells AS (
    SELECT run_at, column_name FROM seen UNION SELECT run_at, column_name FROM runs JOIN added ON added_at < run_at)
SELECT run_at, column_name, n_rows, coalesce(seen.n_filled, 0) AS n_filled,
       CASE WHEN added_at = run_at THEN 'added' WHEN seen.n_filled > 0 THEN 'kept'
            WHEN added_at < run_at THEN 'null_filled' ELSE 'dropped' END AS drift
FROM cells JOIN runs USING (run_at) LEFT JOIN seen USING (run_at, column_name) LEFT JOIN added USING (column_name)
"""

LOSSY_VALUE_QUARANTINE = f"""
WITH {PROPERTY_VALUES},
checked AS (
    SELECT *, try_cast(content::VARCHAR AS DOUBLE) AS number,
           CASE WHEN property_name IN ('time', 'updated', 'tz', 'felt', 'nst') THEN 'bigint'
                WHEN property_name IN ('mag', 'gap', 'rms') THEN 'double'
                WHEN property_name IN ('alert', 'place', 'status') THEN 'string' END AS declared_type,
           CASE WHEN kind IN {JSON_NUMBER_TYPES} THEN 'number' WHEN kind = 'VARCHAR' THEN 'string' ELSE lower(kind) END
               AS found_type
    FROM property_values WHERE kind <> 'NULL')
SELECT response_id, feature_index, property_name, declared_type, found_type,
       CASE WHEN declared_type = 'bigint' AND found_type = 'number' THEN 'lossy' ELSE 'wrong_type' END AS reason
FROM checked
WHERE CASE declared_type WHEN 'string' THEN found_type <> 'string' WHEN 'double' THEN found_type <> 'number'
      WHEN 'bigint' THEN found_type <> 'number' OR number <> floor(number)
                         OR try_cast(content::VARCHAR AS BIGINT) IS NULL
      END
"""

_PAYLOAD = (
    "* EXCLUDE (message_id, catalog_name, published_at, longitude, latitude, depth_km)"
)

NULL_COLUMN_PRUNING = f"""
WITH {VERSIONS}, counts AS (SELECT count(*) AS n_rows, count(COLUMNS({_PAYLOAD})) FROM versions)
SELECT column_name, n_rows, n_filled, n_filled > 0 OR column_name = 'geometry' AS kept
FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE (n_rows)) INTO NAME column_name VALUE n_filled)
"""

EMPTY_ROW_REMOVAL = f"""
WITH {VERSIONS}
SELECT * FROM (
    SELECT message_id, id, time, list_count(list_value(UNPACK(COLUMNS({_PAYLOAD})::VARCHAR)))::INTEGER AS n_filled
    FROM versions)
WHERE n_filled > 0
"""
