"""Shared fragments of the DuckDB reference SQL that defines each query's expected result independently of Spark.

The statements live in each package's `queries_sql` module and expect the input tables as views of the same name.
"""

HOUR_COLUMNS_SQL = "partition_year, partition_month, partition_day, partition_hour"


def epoch_ms(timestamp: str) -> str:
    """Return SQL that converts a UTC timestamp string to epoch milliseconds."""
    return f"epoch_ms(TIMESTAMP '{timestamp}')"


def formatted(millis: str, pattern: str) -> str:
    return f"strftime(make_timestamp(({millis}) * 1000), '{pattern}')"


def format_timestamp(millis: str) -> str:
    return formatted(millis, "%Y-%m-%dT%H:%M:%S")


def day(millis: str) -> str:
    return formatted(millis, "%Y-%m-%d")


def hour_partitions_sql(millis: str) -> str:
    """Return SQL that derives the four partition columns from epoch milliseconds."""
    patterns = ("%Y", "%m", "%d", "%H")
    return ", ".join(
        f"{formatted(millis, p)} AS {name}"
        for p, name in zip(patterns, HOUR_COLUMNS_SQL.split(", "), strict=True)
    )


def floor_hour(millis: str) -> str:
    return f"(({millis}) - (({millis}) % 3600000 + 3600000) % 3600000)"


def nan_to_null(value: str) -> str:
    return f"(CASE WHEN NOT isnan({value}) THEN {value} END)"


def current(name: str = "current_events", predicate: str = "true") -> str:
    """Return a CTE that selects the latest row per id from the versions matching `predicate`."""
    return f"""{name} AS (
    SELECT * FROM versions WHERE id IS NOT NULL AND {predicate}
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated DESC NULLS LAST, message_id DESC) = 1)"""


def json_integer(key: str) -> str:
    is_integer = f"json_type(props, '$.{key}') IN ('BIGINT', 'UBIGINT')"
    return f"CASE WHEN {is_integer} THEN try_cast(props ->> '$.{key}' AS BIGINT) END"


def json_number(key: str) -> str:
    return f"CASE WHEN json_type(props, '$.{key}') IN {JSON_NUMBER_TYPES} THEN try_cast(props ->> '$.{key}' AS DOUBLE) END"


def json_string(key: str) -> str:
    return f"CASE WHEN json_type(props, '$.{key}') = 'VARCHAR' THEN props ->> '$.{key}' END"


JSON_NUMBER_TYPES = "('BIGINT', 'UBIGINT', 'DOUBLE')"

HAS_VALID_COORDINATES = "longitude BETWEEN -180 AND 180 AND latitude BETWEEN -90 AND 90"

VERSIONS = f"""versions AS (
    SELECT * REPLACE ({", ".join(f"{nan_to_null(name)} AS {name}" for name in ("mag", "gap", "rms", "mmi"))}),
           {nan_to_null("geometry.coordinates[1]")} AS longitude,
           {nan_to_null("geometry.coordinates[2]")} AS latitude,
           {nan_to_null("geometry.coordinates[3]")} AS depth_km
    FROM (SELECT message_id, catalog_name, published_at, id, geometry, properties.* FROM event_feed))"""

CURRENT_EVENTS = f"{VERSIONS}, {current()}"

DOCUMENTS = """documents AS (
    SELECT *, CASE WHEN json_valid(body) THEN CASE WHEN json_type(body) = 'OBJECT' THEN body::JSON END END AS document,
           coalesce(http_status < 400 AND contains(content_type, 'application/json') AND document IS NOT NULL, false)
               AS usable,
           coalesce(json_extract(document, '$.features[*]'), []) AS items
    FROM api_responses WHERE endpoint = 'query')"""

FEATURES = f"""{DOCUMENTS},
all_features AS (
    SELECT *, {json_integer("time")} AS time, {json_integer("updated")} AS updated, {json_number("mag")} AS mag,
           CASE WHEN json_exists(props, '$.id') THEN props ->> '$.id' ELSE item ->> '$.id' END AS id
    FROM (SELECT *, CASE WHEN json_type(item, '$.properties') = 'OBJECT' THEN item -> '$.properties' END AS props
          FROM (SELECT response_id, run_at, usable, unnest(items) AS item,
                       (generate_subscripts(items, 1) - 1)::INTEGER AS feature_index
                FROM documents))),
features AS (SELECT * FROM all_features WHERE usable)"""

PROPERTY_VALUES = f"""{FEATURES},
property_values AS (
    SELECT response_id, feature_index, run_at, entry.key AS property_name, entry.type AS kind, entry.value AS content
    FROM features, json_each(props) AS entry)"""
