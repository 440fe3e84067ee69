"""Materialize intermediate results in the cluster's shared scratch directory.

Lineage is truncated by writing Parquet under `spark.checkpoint.dir`. Unlike caching, this survives
executor loss, allows column pruning on later reads, and gives Spark size statistics for choosing
a join strategy. It also enables skew join optimization when joining to an aggregate, which Spark
cannot apply if the join reuses the aggregate's shuffle.
"""

import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from tremorlake.session import is_local
from tremorlake.storage import hadoop_path


def scratch_root(spark: SparkSession) -> str:
    """Return the configured checkpoint directory. Only local sessions fall back to a temporary directory."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not is_local(spark):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tremorlake-"))
    return sc.getCheckpointDir()


class ScratchFolder:
    """A scratch directory, uniquely named so that it contains only its owner's data."""

    def __init__(self, spark: SparkSession, prefix: str, parent: str | None = None):
        self._spark = spark
        self._path = f"{parent or scratch_root(spark)}/{prefix}-{uuid.uuid4().hex}"

    @property
    def path(self) -> str:
        return self._path

    def store(
        self, df: DataFrame, partition_by: Sequence[str] | None = None
    ) -> DataFrame:
        """Write `df` to this directory as Parquet and read it back."""
        df.write.parquet(self._path, partitionBy=partition_by)
        return self._spark.read.schema(df.schema).parquet(self._path)

    def discard(self) -> None:
        """Delete this directory and its contents."""
        file_system, path = hadoop_path(self._spark, self._path)
        file_system.delete(path, True)


class IterationStore:
    """Checkpoint storage for iterative jobs, where each result is derived from the previous one and replaces it."""

    def __init__(self):
        self._current: ScratchFolder | None = None

    def store(self, df: DataFrame) -> DataFrame:
        previous_folder, self._current = self._current, ScratchFolder(
            df.sparkSession, "rows"
        )
        stored_df = self._current.store(df)
        if previous_folder:
            previous_folder.discard()
        return stored_df

    def store_counted(self, df: DataFrame) -> tuple[DataFrame, int]:
        """Like `store`, but also return the row count observed during the write."""
        observation = Observation()
        stored_df = self.store(df.observe(observation, count("*").alias("rows")))
        return stored_df, observation.get["rows"]


def materialize(df: DataFrame) -> DataFrame:
    """Materialize `df` without cleanup, for results that are read after the caller has returned."""
    return ScratchFolder(df.sparkSession, "rows").store(df)


@contextmanager
def staged(df: DataFrame, spark: SparkSession | None = None) -> Iterator[DataFrame]:
    """Materialize `df` for the duration of a `with` block. The result is read through `spark`, if given."""
    folder = ScratchFolder(spark or df.sparkSession, "staged")
    try:
        yield folder.store(df)
    finally:
        folder.discard()
