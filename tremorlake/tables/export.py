"""Export an events table as GeoJSON that the loader can re-ingest."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    bitwise_not,
    coalesce,
    col,
    collect_list,
    concat,
    expr,
    format_string,
    lit,
    monotonically_increasing_id,
    regexp_replace,
    size,
    sort_array,
    struct,
    substr,
    to_json,
)

from tremorlake.functions.geometry_text import with_parsed_geometry
from tremorlake.functions.times import HOUR_PARTITION_COLUMNS, HOUR_PARTITION_SCHEMA
from tremorlake.functions.values import nan_to_null_sql
from tremorlake.operators.ordered import rows_before, with_window_columns
from tremorlake.session import shuffle_partitions

PAGE_SIZE = 20_000

_NON_PROPERTY_COLUMNS = ("id", "geometry", "extracted_at", *HOUR_PARTITION_COLUMNS)


def export_geojson(events: DataFrame, path: str, page_size: int = PAGE_SIZE) -> None:
    """Write each hour's events, newest first, as FeatureCollection files of at most `page_size` features.

    The output is partitioned by year, month, day and hour under `path`, which must not already exist.
    """
    properties = [
        expr(nan_to_null_sql(field)).alias(field.name)
        for field in events.schema
        if field.name not in _NON_PROPERTY_COLUMNS
    ]
    features_df = events.select(
        *HOUR_PARTITION_COLUMNS,
        "id",
        "geometry",
        struct(*properties).alias("properties"),
        col("time").isNull().alias("undated"),
        bitwise_not("time").alias("age"),
        monotonically_increasing_id().alias("tie_break"),
    )
    numbered_df = with_window_columns(
        features_df,
        HOUR_PARTITION_COLUMNS,
        ["undated", "age", "tie_break"],
        position=rows_before(),
    )
    page_keys = [*HOUR_PARTITION_COLUMNS, "page_no"]
    paginated_df = numbered_df.withColumn(
        "page_no", (col("position") / page_size).cast("int") + 1
    )
    # Use a fixed partition count: building documents and opening files cost more than the data size suggests.
    paginated_df = paginated_df.repartition(
        shuffle_partitions(events.sparkSession), *page_keys
    )

    members_json = to_json(struct("id", "properties"), {"ignoreNullFields": "false"})
    # The geometry is already valid JSON; only replace line breaks to keep the document on a single line.
    geometry_json = coalesce(
        regexp_replace("geometry_json", r"[\r\n]", " "), lit("null")
    )
    feature_json = concat(
        lit('{"type":"Feature","geometry":'),
        geometry_json,
        lit(","),
        substr(members_json, lit(2)),
    )
    indexed_feature = struct("position", feature_json.alias("text"))
    pages_df = (
        with_parsed_geometry(paginated_df)
        .groupBy(*page_keys)
        .agg(sort_array(collect_list(indexed_feature)).alias("items"))
    )
    document = format_string(
        '{"type":"FeatureCollection","metadata":{"page":%d,"count":%d},"features":[%s]}',
        "page_no",
        size("items"),
        array_join("items.text", ","),
    )
    writer = pages_df.select(
        *HOUR_PARTITION_COLUMNS, document.alias("value")
    ).write.option("maxRecordsPerFile", 1)
    writer.partitionBy(*HOUR_PARTITION_COLUMNS).text(path)


def read_export(spark: SparkSession, path: str, properties_ddl: str) -> DataFrame:
    """Read one row per exported document, with its partition values and the properties in `properties_ddl`."""
    feature_type = (
        f"struct<id: string, geometry: string, properties: struct<{properties_ddl}>>"
    )
    return spark.read.schema(
        f"metadata struct<page: int>, features array<{feature_type}>, {HOUR_PARTITION_SCHEMA}"
    ).json(path)
