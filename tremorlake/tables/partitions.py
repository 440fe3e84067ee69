"""Helpers for collecting partition sets and listing their directories.

A partition is identified by a tuple of its values as strings. Partition sets are metadata: they scale with
the time range rather than the row count, and Spark's own writer collects the same set to commit a job.
"""

from collections.abc import Callable, Collection, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr

from tremorlake.functions.values import quoted
from tremorlake.storage import list_child_names

Partition = tuple[str, ...]

# Over a century of hourly partitions. Exceeding this indicates a poor choice of partition columns.
MAX_PARTITIONS = 1_000_000

# Object store listings are slow, so directories at the same depth are listed in parallel.
_LISTING_THREADS = 16

# The directory name Spark uses for a null or empty partition value.
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class PartitionDirectory(NamedTuple):
    """A directory in the partition tree and the leading partition values encoded in its path."""

    path: str
    prefix: Partition


def partition_key(columns: Sequence[str]) -> Column:
    """Encode a row's partition values as a single string, which is cheaper to collect than a tuple."""
    values = [f"coalesce(string({quoted(name)}), ''), char(0)" for name in columns]
    return expr(f"concat({', '.join(values)})")


def parse_partition_keys(keys: Iterable[str]) -> frozenset[Partition]:
    """Parse collected `partition_key` values into a set of partitions."""
    return frozenset(
        tuple(value or _HIVE_DEFAULT_PARTITION for value in key.split("\0")[:-1])
        for key in keys
    )


def collect_partitions(df: DataFrame, columns: Sequence[str]) -> frozenset[Partition]:
    """Collect the distinct partition values in `df` to the driver."""
    key_rows = (
        df.select(*columns)
        .distinct()
        .select(partition_key(columns))
        .take(MAX_PARTITIONS + 1)
    )
    if len(key_rows) > MAX_PARTITIONS:
        raise ValueError(
            f"The rows touch more than {MAX_PARTITIONS} partitions of {', '.join(columns)}."
        )
    return parse_partition_keys(row[0] for row in key_rows)


def list_partition_dirs(
    spark: SparkSession,
    root: str,
    columns: Sequence[str],
    partitions: Collection[Partition],
) -> list[PartitionDirectory]:
    """Return the fewest directories under `root` that cover exactly those `partitions` that exist in storage."""
    prefixes = {
        partition[:length]
        for partition in partitions
        for length in range(1, len(columns) + 1)
    }
    return _find_covering_dirs(spark, root, len(columns), prefixes.__contains__)


def list_partition_dirs_in_range(
    spark: SparkSession,
    root: str,
    columns: Sequence[str],
    start: Partition,
    end: Partition,
) -> list[PartitionDirectory]:
    """Return the fewest directories under `root` that cover the partitions from `start` to `end`, inclusive."""

    def in_range(prefix: Partition) -> bool:
        return start[: len(prefix)] <= prefix and prefix[: len(end)] <= end

    return _find_covering_dirs(spark, root, len(columns), in_range)


def _find_covering_dirs(
    spark: SparkSession,
    root: str,
    depth: int,
    prefix_filter: Callable[[Partition], bool],
) -> list[PartitionDirectory]:
    """Traverse the partition tree, pruning subtrees that fail `prefix_filter` so they are never listed."""

    def list_children(directory: PartitionDirectory) -> list[PartitionDirectory]:
        names = [
            name for name in list_child_names(spark, directory.path) if "=" in name
        ]
        return [
            PartitionDirectory(
                f"{directory.path}/{name}",
                (*directory.prefix, unquote(name.partition("=")[2])),
            )
            for name in names
        ]

    def get_matching_children(
        directory: PartitionDirectory,
    ) -> list[PartitionDirectory]:
        return [child for child in children[directory] if prefix_filter(child.prefix)]

    def find_minimal_cover(directory: PartitionDirectory) -> list[PartitionDirectory]:
        if len(directory.prefix) == depth:
            return [directory]
        covering_dirs = [
            subdir
            for child in get_matching_children(directory)
            for subdir in find_minimal_cover(child)
        ]
        return (
            [directory]
            if directory.prefix
            and covering_dirs
            and covering_dirs == children[directory]
            else covering_dirs
        )

    children, level = {}, [PartitionDirectory(root, ())]
    with ThreadPoolExecutor(_LISTING_THREADS) as pool:
        for _ in range(depth):
            children.update(zip(level, pool.map(list_children, level), strict=True))
            level = [
                child
                for directory in level
                for child in get_matching_children(directory)
            ]
    return find_minimal_cover(PartitionDirectory(root, ()))
