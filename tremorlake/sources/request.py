"""Request parameters and URL construction for the service."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, concat, concat_ws, lit, when

from tremorlake.functions.times import format_timestamp_column
from tremorlake.functions.values import ColumnOrName, as_column

# The service's events endpoint and its default request parameters.
EVENTS_ENDPOINT = "query"
MIN_MAGNITUDE = 2.5
ORDER_BY = "time"
ROW_LIMIT = 20_000


@dataclass(frozen=True)
class TimeWindow:
    """An inclusive range of epoch milliseconds. A `start` of None means no lower bound."""

    start: int | None
    end: int

    def holds(self, millis: ColumnOrName) -> Column:
        millis = as_column(millis)
        return (
            millis <= self.end
            if self.start is None
            else millis.between(self.start, self.end)
        )


def row_limit() -> Column:
    """Return the maximum number of features for a request row, defaulting to `ROW_LIMIT`."""
    return coalesce("row_limit", lit(ROW_LIMIT))


def request_target(
    min_magnitude: float = MIN_MAGNITUDE,
    order_by: str = ORDER_BY,
    paths: Mapping[str, str] | None = None,
) -> Column:
    """Build the URL path and query string from a row's `endpoint`, window, `row_limit`, `page_no` and `area_query`.

    The path is the endpoint name unless overridden in `paths`. The service expects whole seconds and a 1-based
    offset. Null parameters are omitted, and lookup endpoints take no parameters.
    """
    path = col("endpoint")
    for endpoint, path_override in (paths or {}).items():
        path = when(col("endpoint") == endpoint, path_override).otherwise(path)
    offset = when(
        col("page_no") > 1, (col("page_no").cast("bigint") - 1) * row_limit() + 1
    )
    events_target = concat_ws(
        "&",
        concat(path, lit("?format=geojson")),
        concat(lit("starttime="), format_timestamp_column("window_start")),
        concat(lit("endtime="), format_timestamp_column("window_end")),
        lit(f"minmagnitude={min_magnitude}&orderby={order_by}"),
        concat(lit("limit="), row_limit().cast("string")),
        concat(lit("offset="), offset.cast("string")),
        "area_query",
    )
    return when(col("endpoint") == EVENTS_ENDPOINT, events_target).otherwise(path)
