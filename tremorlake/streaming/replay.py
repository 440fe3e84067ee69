"""Replay stored tables through a streaming job to bootstrap its state or test checkpoint recovery."""

from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, percentile_approx

from tremorlake.storage import make_folder
from tremorlake.streaming.runner import Job, run_available_now
from tremorlake.tables.lake import Lake


class StreamReplay:
    """Replays tables in `n_batches` batches. The job stops after each batch and restarts from its checkpoint."""

    def __init__(self, lake: Lake, n_batches: int = 3):
        self._lake = lake
        self._deliveries = n_batches
        self._inputs: list[tuple[DataFrame, list[Column], str]] = []

    def stream(self, name: str, df: DataFrame, order_column: str) -> DataFrame:
        """Return a stream that will receive `df` in order of `order_column`, which must be numeric and non-null."""
        landing_dir = self._lake.path("landing", name)
        make_folder(self._lake.spark, landing_dir)
        self._inputs.append((df, self._parts(df, order_column), landing_dir))
        return self._lake.spark.readStream.schema(df.schema).parquet(landing_dir)

    def run(self, job: Job) -> None:
        """Write each batch to the landing directories and run `job`, which reads this replay's streams."""
        for batch_index in range(self._deliveries):
            for df, batch_filters, landing_dir in self._inputs:
                df.filter(batch_filters[batch_index]).write.mode("append").parquet(
                    landing_dir
                )
            run_available_now(
                self._lake.spark, job, self._lake.path("state", "checkpoints")
            )

    def _parts(self, df: DataFrame, order_column: str) -> list[Column]:
        percentiles = [i / self._deliveries for i in range(self._deliveries + 1)]
        bounds = df.agg(percentile_approx(order_column, percentiles, 100)).first()[
            0
        ] or [0] * len(percentiles)
        cumulative_filters = [
            lit(False),
            *(col(order_column) <= bound for bound in bounds[1:-1]),
            lit(True),
        ]
        return [
            ~previous & current for previous, current in pairwise(cumulative_filters)
        ]
