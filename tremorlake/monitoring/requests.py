"""Endpoint health and fetch coverage metrics computed from raw API responses."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    lit,
    octet_length,
    stack,
    when,
)

from tremorlake.functions.times import format_date_column
from tremorlake.operators.ordered import lead_value, sum_before, with_window_columns
from tremorlake.scratch import materialize
from tremorlake.session import use_small_arrow_batches
from tremorlake.sources.responses import decode_event_responses, is_truncated


def find_coverage_gaps(responses: DataFrame) -> DataFrame:
    """Return the intervals within each collector's requested time range that no complete response covers.

    `truncated` is true if a response that hit its row limit overlaps the gap. Gaps are found with a sweep line
    over the request window boundaries, using running counts to avoid a self-join.
    """
    decoded = decode_event_responses(
        responses.filter(col("window_start") < col("window_end"))
    )
    truncated_flag = is_truncated().cast("int")
    complete_flag = (col("reason").isNull() & ~is_truncated()).cast("int")
    delta_cols = ("opened", "covering", "cutting")
    boundary_deltas = stack(
        lit(2),
        "window_start",
        complete_flag,
        complete_flag,
        truncated_flag,
        "window_end",
        lit(0),
        -complete_flag,
        -truncated_flag,
    )
    with use_small_arrow_batches(responses.sparkSession):
        boundaries = materialize(
            decoded.select("collector_id", boundary_deltas.alias("border", *delta_cols))
            .groupBy("collector_id", "border")
            .agg(*[F.sum(name).alias(name) for name in delta_cols])
        )
    prefix_sums = {f"{name}_before": sum_before(name) for name in delta_cols}
    intervals = with_window_columns(
        boundaries,
        ["collector_id"],
        ["border"],
        next_border=lead_value("border"),
        **prefix_sums,
    )
    return (
        intervals.withColumns(
            {name: col(f"{name}_before") + col(name) for name in delta_cols}
        )
        .filter((col("covering") == 0) & col("next_border").isNotNull())
        # Merge uncovered intervals into one gap unless a complete response's window starts between them.
        .groupBy("collector_id", "opened")
        .agg(
            F.min("border").alias("gap_start"),
            F.max("next_border").alias("gap_end"),
            bool_or(col("cutting") > 0).alias("truncated"),
        )
        .drop("opened")
    )


def summarize_endpoint_health(responses: DataFrame) -> DataFrame:
    """Aggregate requests, failures, payload bytes and exact response-time percentiles per endpoint and UTC day.

    Percentiles are computed from a histogram with 1 ms buckets, whose size is bounded by the request timeout.
    """
    group_cols = ["endpoint", "run_day"]
    metrics = {
        "n_requests": count("*"),
        "n_no_response": count_if(col("http_status").isNull()),
        "n_timeouts": count_if(col("error") == "timeout"),
        "n_http_errors": count_if(col("http_status") >= 400),
        "body_bytes": F.sum(coalesce(octet_length("body"), lit(0))),
    }
    histogram = (
        responses.withColumn("run_day", format_date_column("run_at"))
        .groupBy(*group_cols, "elapsed_ms")
        .agg(
            count("elapsed_ms").alias("n_timed"),
            *[metric.alias(name) for name, metric in metrics.items()],
        )
        .withColumn(
            "position",
            F.sum("n_timed").over(
                Window.partitionBy(*group_cols).orderBy("elapsed_ms")
            ),
        )
        .withColumn("n_timed", F.sum("n_timed").over(Window.partitionBy(*group_cols)))
    )
    percentiles = [
        F.min(
            when(100 * col("position") >= pct * col("n_timed"), col("elapsed_ms"))
        ).alias(f"p{pct}_ms")
        for pct in (50, 95)
    ]
    return histogram.groupBy(*group_cols).agg(
        *[F.sum(name).alias(name) for name in metrics], *percentiles
    )
