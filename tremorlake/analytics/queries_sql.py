"""DuckDB SQL equivalents of the queries in this package."""

from tremorlake.sql_fragments import (
    CURRENT_EVENTS,
    HOUR_COLUMNS_SQL,
    HAS_VALID_COORDINATES,
    VERSIONS,
    day,
    floor_hour,
    epoch_ms,
    nan_to_null,
)

VALIDATED_EVENTS_TABLE = f"""
WITH {CURRENT_EVENTS}
SELECT id, make_timestamp(time * 1000) AS event_time, mag, longitude, latitude, depth_km,
       nullif(trim(string_split(place, ',')[-1], concat(' ', chr(9), chr(10), chr(13))), '') AS region_name,
       CASE WHEN status = 'deleted' THEN 'deleted' WHEN time IS NULL THEN 'no_time'
            WHEN time > published_at THEN 'future_time' WHEN mag IS NULL THEN 'no_magnitude'
            WHEN longitude IS NULL OR latitude IS NULL THEN 'no_location'
            WHEN NOT ({HAS_VALID_COORDINATES}) THEN 'out_of_range' END AS reject_reason
FROM current_events
"""

_HISTORY = f"""{VERSIONS},
distinct_versions AS (
    SELECT *, {floor_hour("time")} AS hour_start FROM versions WHERE id IS NOT NULL AND updated IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id, updated ORDER BY message_id DESC) = 1),
history AS (
    SELECT id, (row_number() OVER life)::INTEGER AS version_no,
           updated AS valid_from, lead(updated) OVER life AS valid_to, time, mag, status,
           mag - lag(mag) OVER life AS mag_change, hour_start <> lag(hour_start) OVER life AS hour_moved
    FROM distinct_versions WINDOW life AS (PARTITION BY id ORDER BY updated))"""

EVENT_REVISION_HISTORY = f"WITH {_HISTORY} SELECT * FROM history"

EVENTS_AS_OF_NEW_YEAR = f"""
WITH {_HISTORY}
SELECT id, version_no, time, mag, status, valid_to IS NOT NULL AS revised_since
FROM history WHERE valid_from <= {epoch_ms("2024-01-01")}
QUALIFY version_no = max(version_no) OVER (PARTITION BY id)
"""

CALENDAR_ROLLUP = f"""
SELECT ['hour', 'day', 'month', 'year', 'all'][1 + bit_count(grouping({HOUR_COLUMNS_SQL}))] AS grain, {HOUR_COLUMNS_SQL},
       count(*) AS n_rows, count(DISTINCT id) AS n_ids,
       max({nan_to_null("mag")}) AS max_mag, avg({nan_to_null("mag")}) AS mean_mag,
       max(extracted_at) AS last_extracted_at
FROM stored_events GROUP BY ROLLUP ({HOUR_COLUMNS_SQL})
"""

STRONGEST_EVENTS_PER_DAY = f"""
WITH {CURRENT_EVENTS}
SELECT id, catalog_name, {day("time")} AS event_day,
       row_number() OVER (PARTITION BY catalog_name, event_day ORDER BY mag DESC, time, id)::INTEGER AS rank_no,
       mag, time, place
FROM current_events WHERE time IS NOT NULL AND mag >= 2.5 AND status IS DISTINCT FROM 'deleted'
QUALIFY rank_no <= 3
"""

MAGNITUDE_FREQUENCY = f"""
WITH {CURRENT_EVENTS},
measured AS (
    SELECT catalog_name, floor(mag * 2) / 2 AS mag_bin,
           count(*) OVER (PARTITION BY catalog_name ORDER BY floor(mag * 2) DESC) AS n_at_least,
           CASE WHEN max(mag) OVER own > 2.5 THEN log10(exp(1)) / (avg(mag) OVER own - 2.5) END AS b_value
    FROM current_events WHERE mag >= 2.5 AND isfinite(mag) WINDOW own AS (PARTITION BY catalog_name))
SELECT catalog_name, mag_bin, count(*) AS n_events, n_at_least, max(b_value) AS b_value FROM measured GROUP BY ALL
"""

ACTIVITY_GRID = f"""
WITH {CURRENT_EVENTS}
SELECT if(longitude = 180, -180, floor(longitude))::INTEGER AS cell_lon,
       if(latitude = 90, 89, floor(latitude))::INTEGER AS cell_lat,
       count(*) AS n_events, count(DISTINCT catalog_name) AS n_catalogs, max(mag) AS max_mag,
       avg(depth_km) AS mean_depth_km, sum(pow(10, 1.5 * mag + 4.8)) AS energy_joules
FROM current_events WHERE mag >= 2.5 AND {HAS_VALID_COORDINATES} GROUP BY ALL
"""

BUSIEST_CELLS = f"""
WITH {VERSIONS}
SELECT floor(4 * longitude)::INTEGER AS cell_x, floor(4 * latitude)::INTEGER AS cell_y, count(*) AS approx_rows,
       (sum(count(*)) OVER ())::BIGINT AS n_total
FROM versions WHERE {HAS_VALID_COORDINATES} GROUP BY cell_x, cell_y
QUALIFY approx_rows >= 0.0015::DOUBLE * n_total
"""

_DISTANCE = """2 * 6371 * asin(sqrt(least(1, pow(sin((radians(b.latitude) - radians(a.latitude)) / 2), 2)
    + cos(radians(a.latitude)) * cos(radians(b.latitude))
      * pow(sin((radians(b.longitude) - radians(a.longitude)) / 2), 2))))"""

CROSS_CATALOG_DUPLICATES = f"""
WITH {CURRENT_EVENTS},
located AS (SELECT id, catalog_name, time, longitude, latitude FROM current_events WHERE {HAS_VALID_COORDINATES})
SELECT a.id, b.id AS match_id, b.time - a.time AS time_diff_ms, {_DISTANCE} AS distance_km
FROM (SELECT *, time // 10000 + unnest([-1, 0, 1]) AS step FROM located) AS a
JOIN located AS b ON b.time // 10000 = a.step
WHERE abs(time_diff_ms) <= 10000 AND a.catalog_name <> b.catalog_name AND distance_km <= 30
QUALIFY row_number() OVER (PARTITION BY a.id ORDER BY abs(b.time - a.time), b.id) = 1
"""

EVENT_ALIAS_GROUPS = f"""
WITH RECURSIVE {VERSIONS},
named AS (SELECT id, unnest(string_split(ids, ',')) AS other FROM versions WHERE id IS NOT NULL),
links AS MATERIALIZED (
    SELECT id AS a, other AS b FROM named WHERE other <> '' UNION SELECT other, id FROM named WHERE other <> ''),
known AS MATERIALIZED (SELECT DISTINCT id FROM versions WHERE id IS NOT NULL),
reach AS (SELECT id, id AS reached FROM known UNION SELECT id, b FROM reach JOIN links ON a = reached)
SELECT id, min(reached) AS group_id, count(*) AS group_size FROM reach WHERE reached IN (FROM known) GROUP BY id
"""

AFTERSHOCK_SEQUENCES = f"""
WITH RECURSIVE {CURRENT_EVENTS},
used AS MATERIALIZED (
    SELECT id, time, mag, longitude, latitude FROM current_events WHERE time IS NOT NULL AND mag >= 2.5 AND {HAS_VALID_COORDINATES}),
parents AS MATERIALIZED (
    SELECT a.id, first(b.id ORDER BY b.time DESC, b.id) AS parent_id
    FROM used AS a JOIN used AS b ON b.time < a.time AND b.time >= a.time - 72 * 3600000
    WHERE b.mag >= 5 AND b.mag > a.mag AND {_DISTANCE} <= 50 GROUP BY a.id),
tree AS (
    SELECT id, NULL::VARCHAR AS parent_id, id AS root_id, 0 AS generation FROM used ANTI JOIN parents USING (id)
    UNION ALL
    SELECT parents.id, parents.parent_id, root_id, generation + 1 FROM tree JOIN parents ON parents.parent_id = tree.id)
SELECT *, count(*) OVER (PARTITION BY root_id) AS sequence_size FROM tree
"""
