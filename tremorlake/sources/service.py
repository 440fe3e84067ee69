"""Scan the live service: executors send the planned requests and return raw response rows."""

from collections.abc import Iterator, Mapping, Sequence
from contextlib import AbstractContextManager, ExitStack, contextmanager
from dataclasses import dataclass, field, replace
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import (
    array,
    array_size,
    col,
    count_if,
    inline,
    least,
    lit,
    shiftright,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema

from tremorlake.functions.json_features import split_features
from tremorlake.functions.times import HOUR_MS, SECOND_MS, floor_to
from tremorlake.functions.values import is_true
from tremorlake.scratch import staged
from tremorlake.session import (
    as_schema,
    create_local_dataframe,
    use_small_arrow_batches,
)
from tremorlake.sources.request import (
    EVENTS_ENDPOINT,
    MIN_MAGNITUDE,
    ORDER_BY,
    ROW_LIMIT,
    TimeWindow,
    request_target,
)
from tremorlake.sources.responses import LookupSpec, declares_json, succeeded
from tremorlake.sources.transport import TIMEOUT_SECONDS, Transport, send_request

REQUEST_COLUMNS = (
    "response_id",
    "collector_id",
    "run_at",
    "endpoint",
    "window_start",
    "window_end",
    "row_limit",
)
# `previous_page` is a hash of the previous page's features.
_REQUEST_OPTIONS = "window_start bigint, window_end bigint, row_limit int, area_query string, page_no int, previous_page bigint"
RESPONSE_SCHEMA = (
    f"response_id bigint, collector_id bigint, run_at bigint, endpoint string, {_REQUEST_OPTIONS}, request string, "
    "elapsed_ms int, http_status int, content_type string, body string, error string"
)
_SLICE_COLUMNS = ("collector_id", "endpoint", "row_limit", "area_query")

# A task flushes its buffered responses to Spark once their bodies total this many characters.
_FLUSH_CHARACTERS = 1024 * 1024


@dataclass(frozen=True)
class Service:
    """Client for the service. `max_parallel` limits concurrent requests and defaults to one per core.

    `paths` overrides the paths of the `query`, `catalogs` and `contributors` endpoints, relative to the base URL.
    """

    transport: Transport
    min_magnitude: float = MIN_MAGNITUDE
    order_by: str = ORDER_BY
    row_limit: int = ROW_LIMIT
    slice_hours: int = 6
    timeout_seconds: float = TIMEOUT_SECONDS
    max_parallel: int | None = None
    collector_id: int = 0
    paths: Mapping[str, str] = field(default_factory=dict)

    def scan(self, requests: DataFrame) -> DataFrame:
        """Return one raw response row per row of `requests`, including failed requests.

        Every action on the result resends the requests, so write it to storage before using it. Requests with a
        recorded reply contain whole documents and are written under `use_small_arrow_batches`.
        """
        transport = self.transport
        timeout = self.timeout_seconds
        schema = as_schema(RESPONSE_SCHEMA)
        arrow_schema = to_arrow_schema(schema)

        def fetch_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            responses, buffered_chars = [], 0
            for request in (
                request for batch in batches for request in batch.to_pylist()
            ):
                responses.append(send_request(transport, request, timeout))
                buffered_chars += len(responses[-1]["body"] or "")
                if buffered_chars >= _FLUSH_CHARACTERS:
                    yield pa.RecordBatch.from_pylist(responses, arrow_schema)
                    responses, buffered_chars = [], 0
            yield pa.RecordBatch.from_pylist(responses, arrow_schema)

        target = request_target(self.min_magnitude, self.order_by, self.paths)
        prepared = _with_all_options(requests).withColumn("request", target)
        return prepared.repartition(self._tasks(requests), "response_id").mapInArrow(
            fetch_partition, schema
        )

    def identify(self, planned: DataFrame, run_at: int) -> DataFrame:
        """Add the run time, the collector id and a deterministic `response_id` to planned requests."""
        defaults = (
            {}
            if "collector_id" in planned.columns
            else {"collector_id": lit(self.collector_id).cast("bigint")}
        )
        requests = _with_all_options(planned).withColumns(
            {**defaults, "run_at": lit(run_at).cast("bigint")}
        )
        return requests.withColumn(
            "response_id", shiftrightunsigned(xxhash64(*sorted(requests.columns)), 1)
        )

    def ask(self, planned: DataFrame, run_at: int) -> DataFrame:
        """Assign ids to one run's planned requests and fetch them with `scan`."""
        return self.scan(self.identify(planned, run_at))

    def fetch_lists(
        self, spark: SparkSession, specs: Sequence[LookupSpec], run_at: int
    ) -> DataFrame:
        """Fetch the given lookup lists with `scan`."""
        return self.ask(
            create_local_dataframe(
                spark, [(spec.entity,) for spec in specs], "endpoint string"
            ),
            run_at,
        )

    def fetch_window(
        self, spark: SparkSession, window: TimeWindow, run_at: int
    ) -> AbstractContextManager[DataFrame]:
        """Split a time window into slices and call `fetch_slices`. Adjacent slices share their boundary timestamp."""
        if window.start is None:
            raise ValueError(
                "A request to the service needs a start; give the load a lookback."
            )
        step = self.slice_hours * HOUR_MS
        start = window.start - window.start % SECOND_MS
        end = window.end + -window.end % SECOND_MS
        bounds = col("id").alias("window_start"), least(
            col("id") + step, lit(end)
        ).alias("window_end")
        slices = spark.range(start, end, step).select(
            *bounds, lit(self.row_limit).alias("row_limit")
        )
        return self.fetch_slices(slices, run_at)

    @contextmanager
    def fetch_slices(self, slices: DataFrame, run_at: int) -> Iterator[DataFrame]:
        """Yield all responses for rows of `window_start`, `window_end` and `row_limit`, staged until the context exits.

        A response that reaches the row limit is discarded, and its slice is split in half and requested again. A
        one-second slice cannot be split, so its response is kept, flagged as `continued`, and the next page is fetched.
        If the service returns the same page again, pagination stops without setting that flag.
        """
        pending = slices.withColumns(
            {"endpoint": lit(EVENTS_ENDPOINT), "page_no": lit(1)}
        )
        results = []
        with ExitStack() as stack:
            service = self
            while True:
                observation, n_incomplete = Observation(), count_if(
                    col("halved") | col("continued")
                ).alias("n_open")
                classified = _with_next_step(service.ask(pending, run_at)).observe(
                    observation, n_incomplete
                )
                with use_small_arrow_batches(slices.sparkSession):
                    responses = stack.enter_context(staged(classified))
                results.append(
                    responses.where("NOT halved").drop(
                        "halved", "page", "previous_page"
                    )
                )
                if not observation.get["n_open"]:
                    break
                pending = _build_follow_up_requests(responses)
                service = replace(
                    self,
                    max_parallel=min(self._tasks(slices), observation.get["n_open"]),
                )
            yield reduce(DataFrame.unionByName, results)

    def _tasks(self, requests: DataFrame) -> int:
        return (
            self.max_parallel or requests.sparkSession.sparkContext.defaultParallelism
        )


def _with_all_options(requests: DataFrame) -> DataFrame:
    missing_options = [
        option
        for option in as_schema(_REQUEST_OPTIONS)
        if option.name not in requests.columns
    ]
    null_columns = {
        option.name: lit(None).cast(option.dataType) for option in missing_options
    }
    return requests.withColumns(null_columns) if null_columns else requests


def _with_next_step(responses: DataFrame) -> DataFrame:
    at_row_limit = is_true(
        succeeded() & declares_json() & (array_size("features") >= col("row_limit"))
    )
    is_splittable = col("window_end") - col("window_start") > SECOND_MS
    columns = {
        "halved": at_row_limit & is_splittable,
        "continued": at_row_limit
        & ~is_splittable
        & ~xxhash64("features").eqNullSafe(col("previous_page")),
        "page": xxhash64("features"),
    }
    return (
        responses.withColumn("features", split_features(col("body")).features)
        .withColumns(columns)
        .drop("features")
    )


def _build_follow_up_requests(responses: DataFrame) -> DataFrame:
    start = col("window_start")
    end = col("window_end")
    midpoint = floor_to(start + shiftright(end - start, 1), SECOND_MS)

    def build_request(*values: Column) -> Column:
        names = "window_start", "window_end", "page_no", "previous_page"
        return struct(
            *[value.alias(name) for value, name in zip(values, names, strict=True)]
        )

    halves = array(
        *[
            build_request(*bounds, lit(1), lit(None))
            for bounds in ((start, midpoint), (midpoint, end))
        ]
    )
    next_page = array(build_request(start, end, col("page_no") + 1, col("page")))
    return responses.select(
        *_SLICE_COLUMNS,
        inline(when(col("halved"), halves).when(col("continued"), next_page)),
    )
