"""DataFrame helpers shared by the corpus operators. None of them runs Python on the executors."""

from collections.abc import Callable
from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, inline, transform, xxhash64

from tremorlake.functions.values import as_column
from tremorlake.scratch import ScratchFolder
from tremorlake.session import session_settings

_SMALL_BYTES_PER_CORE = 16 << 20


class Workspace:
    """Context manager for an operator's intermediate tables in the shared scratch folder. Deletes them on exit."""

    def __init__(self):
        self._folders: list[ScratchFolder] = []

    def store(self, df: DataFrame) -> DataFrame:
        """Materialize `df`. The result is valid until the context exits."""
        self._folders.append(ScratchFolder(df.sparkSession, "work"))
        return store(df, self._folders[-1])

    def __enter__(self) -> "Workspace":
        return self

    def __exit__(self, *_) -> None:
        for folder in self._folders:
            folder.discard()


def store(df: DataFrame, folder: ScratchFolder | None = None) -> DataFrame:
    """Materialize `df` in the shared scratch folder, where it survives executor loss.

    Spark then knows its size, so joins broadcast it only below the session's threshold and split skewed keys otherwise.
    """
    with eager_shuffle_cleanup(df.sparkSession):
        return (folder or ScratchFolder(df.sparkSession, "rows")).store(df)


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager:
    """Return a context in which writes delete their shuffle files on completion, not at a later garbage collection."""
    return session_settings(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    )


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from `data_dir`, repartitioning by its first column if it is small with fewer files than cores."""
    df = spark.read.parquet(f"{data_dir}/{name}.parquet")
    n_cores = spark.sparkContext.defaultParallelism
    n_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    if n_bytes < n_cores * _SMALL_BYTES_PER_CORE and len(df.inputFiles()) < n_cores:
        return df.repartition(n_cores, df.columns[0])
    return df


def bounded_sample(df: DataFrame, key: str, max_rows: int) -> DataFrame:
    """Return the `max_rows` rows with the lowest hash of `key`, a uniform sample independent of partitioning."""
    return df.orderBy(xxhash64(key), *df.columns).limit(max_rows)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once per row even if it is referenced repeatedly or inside a lambda."""
    return transform(array(value), lambda x: body(x))[0]


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of a struct as columns, replacing existing columns with the same names.

    The fields come from a generator expression, so a downstream filter reads them instead of re-evaluating the struct.
    """
    fields = inline(array(struct_col))
    field_names = {name.lower() for name in df.select(fields).columns}
    return df.select(
        *[as_column(name) for name in df.columns if name.lower() not in field_names],
        fields,
    )
