"""Replay recorded responses to simulate live loads offline."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, max_by, struct

from tremorlake.sources.service import Service
from tremorlake.sources.transport import Reply, Transport, recorded_transport

_REQUEST_KEYS = [
    "run_at",
    "collector_id",
    "endpoint",
    "window_start",
    "window_end",
    "page_no",
]


@dataclass(frozen=True, kw_only=True)
class RecordedService(Service):
    """A service that looks up responses by joining requests to `recordings`. Unmatched requests get no response.

    A recording has a `reply_id`, the fields of a `Reply`, and the `run_at`, `collector_id`, `endpoint`, window and
    `page_no` of its request. Recordings of the same request are deduplicated by keeping the highest `reply_id`.
    """

    recordings: DataFrame
    transport: Transport = recorded_transport

    def ask(self, planned_requests: DataFrame, run_at: int) -> DataFrame:
        join_key = struct(*_REQUEST_KEYS).alias("recorded_request")
        latest_response = max_by(struct(*Reply._fields), "reply_id").alias("recorded")
        responses = (
            self.recordings.filter(col("run_at") == run_at)
            .groupBy(join_key)
            .agg(latest_response)
        )
        requests = self.identify(planned_requests, run_at).select("*", join_key)
        return self.scan(requests.join(responses, "recorded_request", "left"))
