"""A Parquet table addressed by its path.

The data files are plain partitioned Parquet that any engine can read. A `_table.json` metadata file
stores the merged schema, so reads do not have to scan file footers and partition values remain strings.
It also records the number of successful writes and the last operation.

A table supports one writer at a time, and all data changes use Spark's native append and overwrite
modes. Changes derived from existing rows are first staged next to the table and recorded in a
journal, so an interrupted write loses no data: the next writer completes the change.
"""

import json
import logging
from collections import defaultdict
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import replace
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import collect_set, count, expr, lit
from pyspark.sql.types import StructType

from tremorlake.functions.values import as_column, is_true, quoted
from tremorlake.outcomes import (
    APPEND,
    CREATE,
    DELETE_INSERT,
    MERGE,
    OVERWRITE,
    REPLACE_PARTITIONS,
    REWRITE,
)
from tremorlake.scratch import ScratchFolder, staged
from tremorlake.session import (
    as_schema,
    run_concurrently,
    create_local_dataframe,
    session_settings,
)
from tremorlake.storage import has_data, read_text, write_text
from tremorlake.tables.definition import (
    DEFAULT_PROPERTIES,
    Definition,
    infer_definition,
)
from tremorlake.tables.partitions import (
    PartitionDirectory,
    Partition,
    parse_partition_keys,
    list_partition_dirs_in_range,
    list_partition_dirs,
    partition_key,
    collect_partitions,
)

log = logging.getLogger(__name__)

Transform = Callable[[DataFrame], DataFrame]

# Partition column for rows staged in the journal. It is never written to the table.
JOURNAL_DIR = "_journal_shelf"


class WriteResult(NamedTuple):
    """The row count and partitions written by a single operation."""

    rows: int
    partitions: frozenset[Partition]


class Table:
    """The table at `path`. `partition_by` and `properties` apply when this object creates or overwrites it."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: Sequence[str] | None = None,
        properties: Mapping[str, str] = DEFAULT_PROPERTIES,
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self._partition_by = partition_by
        self._properties = properties
        self._definition_file = f"{self.path}/_table.json"
        # Keep the journal outside the table directory, which a full overwrite clears.
        parent, separator, name = self.path.rpartition("/")
        self._journal_folder = f"{parent}{separator}_journal"
        self._journal_file = f"{self._journal_folder}/{name}.json"

    def definition(self) -> Definition | None:
        """Return the table's schema, partitioning and properties, or None if it does not exist."""
        definition_json = read_text(self.spark, self._definition_file)
        if not definition_json and (
            journal_json := read_text(self.spark, self._journal_file)
        ):
            # An unfinished full overwrite has cleared the directory, so fall back to the journal.
            definition_json = json.loads(journal_json)["definition"]
        return (
            Definition.from_json(definition_json)
            if definition_json
            else infer_definition(self.spark, self.path)
        )

    def exists(self) -> bool:
        return self.definition() is not None

    def schema(self) -> StructType:
        """Return the table's schema, or an empty schema if the table does not exist."""
        definition = self.definition()
        return StructType() if definition is None else definition.schema

    def read(self) -> DataFrame | None:
        """Return all rows, or None if the table does not exist."""
        definition = self.definition()
        return definition and self._scan(
            definition, [PartitionDirectory(self.path, ())]
        )

    def read_as(
        self, schema: StructType | str, partitions: Collection[Partition] | None = None
    ) -> DataFrame:
        """Read rows conformed to `schema`, filling missing columns with nulls. A missing table reads as empty."""
        schema = as_schema(schema)
        df = self.read() if partitions is None else self.read_partitions(partitions)
        if df is None:
            return create_local_dataframe(self.spark, [], schema)
        existing_cols = set(df.columns)
        return df.select(
            [
                (as_column(field.name) if field.name in existing_cols else lit(None))
                .cast(field.dataType)
                .alias(field.name)
                for field in schema
            ]
        )

    def read_partitions(self, partitions: Collection[Partition]) -> DataFrame | None:
        """Read `partitions` without listing other directories. Return None if the table does not exist."""
        definition = self.definition()
        if definition is None:
            return None
        return self._scan(
            definition,
            list_partition_dirs(
                self.spark, self.path, definition.partition_by, partitions
            ),
        )

    def read_range(self, start: Partition, end: Partition) -> DataFrame | None:
        """Read the partitions from `start` to `end` inclusive. Return None if the table does not exist."""
        definition = self.definition()
        if definition is None:
            return None
        return self._scan(
            definition,
            list_partition_dirs_in_range(
                self.spark, self.path, definition.partition_by, start, end
            ),
        )

    def files(self) -> DataFrame | None:
        """List each data file's `path`, `length` and partition values without opening it; None if there is no table."""
        definition = self.definition()
        if definition is None:
            return None
        binary_file_schema = as_schema(
            "path string, modificationTime timestamp, length bigint, content binary"
        )
        schema = StructType(
            [
                *binary_file_schema,
                *(definition.schema[name] for name in definition.partition_by),
            ]
        )
        reader = self.spark.read.format("binaryFile").schema(schema)
        files_df = (
            reader.load(self.path)
            if has_data(self.spark, self.path)
            else create_local_dataframe(self.spark, [], schema)
        )
        return files_df.drop("modificationTime", "content")

    def read_for_update(self) -> DataFrame | None:
        """Recover any interrupted change, then read the table. Intended for the table's writer."""
        self.recover()
        return self.read()

    def recover(self) -> None:
        """Replay any interrupted change from the journal. Called before every write."""
        journal_json = read_text(self.spark, self._journal_file)
        if journal_json:
            log.warning("Finishing an interrupted change of %s", self.path)
            entry = json.loads(journal_json)
            definition = Definition.from_json(entry["definition"])
            staged_df = (
                self.spark.read.schema(definition.schema)
                .parquet(entry["rows"])
                .drop(JOURNAL_DIR)
            )
            self._publish(staged_df, definition, entry["partitions"])

    def create_if_absent(self, schema: StructType | str) -> bool:
        """Create an empty table if none exists, and return whether it was created."""
        self.recover()
        if self.exists():
            return False
        self._create(as_schema(schema))
        return True

    def append(self, batch_df: DataFrame) -> WriteResult:
        """Append the batch as new files, matching columns by name and adding new columns to the schema."""
        return self._append(batch_df, APPEND)

    def append_new(self, batch_df: DataFrame, key_cols: Sequence[str]) -> WriteResult:
        """Append only rows whose keys are not already in the table, so redelivering a batch is idempotent."""
        self.recover()
        definition = self.definition()
        if definition is not None:
            partitions = (
                collect_partitions(batch_df, definition.partition_by)
                if definition.partition_by
                else None
            )
            batch_df = batch_df.join(
                self.read_as(batch_df.select(*key_cols).schema, partitions),
                list(key_cols),
                "left_anti",
            )
        return self.append(batch_df)

    def replace_partitions(self, batch_df: DataFrame) -> WriteResult:
        """Overwrite the partitions present in the batch, which must contain their complete data.

        Other partitions are untouched. The call is idempotent, and retrying repairs an interrupted write.
        """
        return self._write(*self._fit(batch_df, REPLACE_PARTITIONS), mode="overwrite")

    def overwrite(self, batch_df: DataFrame) -> WriteResult:
        """Replace all rows and the schema. If the batch cannot be computed, the old table stays."""
        self.recover()
        old_definition = self.definition()
        if old_definition is None:
            return self._append(batch_df, OVERWRITE)
        new_definition = replace(
            old_definition.after(OVERWRITE),
            schema=StructType(),
            properties={**self._properties, **old_definition.properties},
        )
        if self._partition_by is not None:
            new_definition = replace(
                new_definition, partition_by=tuple(self._partition_by)
            )
        batch_df = new_definition.conform(batch_df)
        return self._change(batch_df, new_definition.merged_with(batch_df.schema), None)

    def rewrite_partitions(
        self,
        partitions: Collection[Partition],
        transform: Transform,
        distribute: Transform | None = None,
        operation: str = REWRITE,
        staging_key: Column | None = None,
    ) -> WriteResult:
        """Rewrite `partitions` by applying `transform` to their rows, dropping any partition left empty.

        `partitions` must also include every partition that gains rows. `distribute` can repartition the new
        rows across write tasks to control the file count. The write is recorded as `operation`.
        If `staging_key` is given, the staged rows are partitioned by it. `distribute` then receives its value in
        the `JOURNAL_DIR` column, can use it for partition pruning, and must drop that column.
        """
        self.recover()
        if not partitions:
            if definition := self.definition():
                self._save(definition.after(operation))
            return WriteResult(0, frozenset())
        df, definition = self._fit(
            transform(self.read_partitions(partitions)), operation
        )
        return self._change(
            df,
            definition,
            sorted(partitions) if definition.partition_by else None,
            distribute,
            staging_key,
        )

    def delete_then_insert(self, predicate: Column | str, batch_df: DataFrame) -> None:
        """Delete rows where `predicate` is true and insert the batch, creating the table if needed."""
        predicate = expr(predicate) if isinstance(predicate, str) else predicate
        is_retained = ~is_true(predicate)
        with staged(batch_df) as staged_df:
            self._exchange(
                DELETE_INSERT,
                staged_df,
                lambda df: df.filter(is_retained),
                lambda df: df.filter(predicate),
            )

    def replace_keys(
        self,
        keys_df: DataFrame,
        batch_df: DataFrame,
        within: Collection[Partition] | None = None,
    ) -> None:
        """Delete rows matching `keys_df` and insert the batch. Both DataFrames are evaluated more than once.

        To avoid a full table scan, pass the partitions containing all matching rows and batch rows as `within`.
        """

        def make_key_join(how: str) -> Transform:
            return lambda df: df.join(
                keys_df,
                [df[name].eqNullSafe(keys_df[name]) for name in keys_df.columns],
                how,
            )

        self._exchange(
            MERGE,
            batch_df,
            make_key_join("left_anti"),
            make_key_join("left_semi"),
            within,
        )

    def upsert(self, batch_df: DataFrame, key_cols: Sequence[str]) -> None:
        """Insert or replace rows by `key_cols`. Assumes that a key never moves between partitions."""
        definition = self.definition()
        self.replace_keys(
            batch_df.select(*key_cols),
            batch_df,
            definition and collect_partitions(batch_df, definition.partition_by),
        )

    def _exchange(
        self,
        operation: str,
        batch_df: DataFrame,
        select_retained: Transform,
        select_deleted: Transform,
        affected_partitions: Collection[Partition] | None = None,
    ) -> None:
        """Replace the rows from `select_deleted` with the batch, rewriting only the affected partitions."""
        self.recover()
        definition = self.definition()
        if definition is None:
            self._append(batch_df, operation)
            return
        batch_df, partition_cols = definition.conform(batch_df), definition.partition_by
        if affected_partitions is None:
            affected_partitions = collect_partitions(
                select_deleted(self.read())
                .select(*partition_cols)
                .union(batch_df.select(*partition_cols)),
                partition_cols,
            )

        def replace_rows(df: DataFrame) -> DataFrame:
            return select_retained(df).unionByName(batch_df, allowMissingColumns=True)

        if affected_partitions:
            self.rewrite_partitions(
                affected_partitions, replace_rows, operation=operation
            )
        else:
            self._save(definition.merged_with(batch_df.schema).after(operation))

    def _blank_definition(self) -> Definition:
        return Definition(
            StructType(),
            tuple(self._partition_by or ()),
            self._properties,
            last_operation=CREATE,
        )

    def _create(self, schema: StructType) -> None:
        self._save(self._blank_definition().merged_with(schema))

    def _append(self, batch_df: DataFrame, operation: str) -> WriteResult:
        return self._write(*self._fit(batch_df, operation), mode="append")

    def _fit(self, batch_df: DataFrame, operation: str) -> tuple[DataFrame, Definition]:
        """Return the batch cast to the table's types, and the definition to save after writing it."""
        self.recover()
        existing_definition = self.definition()
        definition = existing_definition or self._blank_definition()
        batch_df = definition.conform(batch_df)
        if existing_definition is None:
            # Save the schema first, so an interrupted write never leaves types to be inferred from directory names.
            self._create(batch_df.schema)
        return batch_df, definition.merged_with(batch_df.schema).after(operation)

    def _save(self, definition: Definition) -> None:
        write_text(self.spark, self._definition_file, definition.to_json())

    def _scan(
        self, definition: Definition, partition_dirs: Sequence[PartitionDirectory]
    ) -> DataFrame:
        if not partition_dirs:
            return create_local_dataframe(self.spark, [], definition.schema)
        reader = self.spark.read.schema(definition.schema).option("basePath", self.path)
        # Cap listing parallelism; Spark would otherwise start one task per directory.
        listing_parallelism = str(self.spark.sparkContext.defaultParallelism)
        with session_settings(
            self.spark,
            {
                "spark.sql.sources.parallelPartitionDiscovery.parallelism": listing_parallelism
            },
        ):
            df = reader.parquet(
                *[partition_dir.path for partition_dir in partition_dirs]
            )
        return df.selectExpr(*map(quoted, definition.schema.names))

    def _write(
        self,
        df: DataFrame,
        definition: Definition,
        mode: str,
        overwrite_mode: str = "dynamic",
        distribute: Transform | None = None,
    ) -> WriteResult:
        partition_cols = definition.partition_by
        if distribute:
            df = distribute(df)
        elif partition_cols:
            # Shuffle each partition to a single task, letting Spark split skewed partitions across several.
            df = df.hint("rebalance", *partition_cols)
        observation = Observation()
        df = df.observe(
            observation,
            count("*").alias("rows"),
            collect_set(partition_key(partition_cols)).alias("touched"),
        )
        # File-open overhead dominates small writes, so spread them across all cores as well.
        with session_settings(
            self.spark, {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k"}
        ):
            writer = df.write.mode(mode).option(
                "partitionOverwriteMode", overwrite_mode
            )
            writer.partitionBy(*partition_cols).parquet(self.path)
        self._save(definition)
        metrics = observation.get
        log.info("Wrote %d rows to %s", metrics["rows"], self.path)
        return WriteResult(metrics["rows"], parse_partition_keys(metrics["touched"]))

    def _change(
        self,
        df: DataFrame,
        definition: Definition,
        partitions: Sequence[Partition] | None,
        distribute: Transform | None = None,
        staging_key: Column | None = None,
    ) -> WriteResult:
        """Stage `df`, record it in the journal, then overwrite `partitions` (the whole table if None)."""
        # Validate before journaling: an entry that can never be applied would block all later writes.
        if not set(definition.partition_by) < set(df.columns):
            raise ValueError(
                f"Rows for {self.path} need the columns {definition.partition_by} and at least one more."
            )
        # Stage on the table's own storage, since these rows may be the only copy after a crash.
        staging_dir = ScratchFolder(self.spark, "change", parent=self._journal_folder)
        try:
            df = (
                staging_dir.store(df)
                if staging_key is None
                else staging_dir.store(
                    df.withColumn(JOURNAL_DIR, staging_key), [JOURNAL_DIR]
                )
            )
        except Exception:
            staging_dir.discard()
            raise
        entry = {
            "rows": staging_dir.path,
            "definition": definition.to_json(),
            "partitions": partitions,
        }
        write_text(self.spark, self._journal_file, json.dumps(entry))
        result = self._publish(df, definition, partitions, distribute)
        staging_dir.discard()
        return result

    def _publish(
        self,
        df: DataFrame,
        definition: Definition,
        partitions: Sequence[Partition] | None,
        distribute: Transform | None = None,
    ) -> WriteResult:
        result = self._write(
            df,
            definition,
            "overwrite",
            "static" if partitions is None else "dynamic",
            distribute,
        )
        if empty_partitions := set(map(tuple, partitions or ())) - result.partitions:
            self._publish_empty(empty_partitions, definition.partition_by)
        write_text(self.spark, self._journal_file, "")
        return result

    def _publish_empty(
        self, partitions: Collection[Partition], partition_by: Sequence[str]
    ) -> None:
        """Truncate the given partitions.

        Each statement lists and commits in the partition's parent directory, so only statements with
        different parents at the same depth run concurrently.
        """
        dirs_by_depth = defaultdict(lambda: defaultdict(list))
        for partition_dir in list_partition_dirs(
            self.spark, self.path, partition_by, partitions
        ):
            dirs_by_depth[len(partition_dir.prefix)][partition_dir.prefix[:-1]].append(
                partition_dir
            )

        def truncate_sequentially(sibling_dirs: Sequence[PartitionDirectory]) -> None:
            for partition_dir in sibling_dirs:
                self._overwrite_with_no_rows(partition_dir, partition_by)

        for dirs_by_parent in dirs_by_depth.values():
            run_concurrently(
                self.spark,
                *[
                    partial(truncate_sequentially, sibling_dirs)
                    for sibling_dirs in dirs_by_parent.values()
                ],
            )

    def _overwrite_with_no_rows(
        self, partition_dir: PartitionDirectory, partition_by: Sequence[str]
    ) -> None:
        """Truncate one partition with a static overwrite, since dynamic overwrite skips partitions with no new rows."""
        static_col, *dynamic_cols = map(
            quoted, partition_by[len(partition_dir.prefix) - 1 :]
        )
        siblings_df = (
            self.spark.read.schema(
                ", ".join(
                    f"{name} string" for name in ("_no_data", static_col, *dynamic_cols)
                )
            )
            .option("partitionOverwriteMode", "static")
            .parquet(partition_dir.path.rpartition("/")[0])
        )
        partition_spec = ", ".join([f"{static_col} = :value", *dynamic_cols])
        nulls = ", ".join(["NULL"] * (1 + len(dynamic_cols)))
        self.spark.sql(
            f"INSERT OVERWRITE {{siblings}} PARTITION ({partition_spec}) SELECT {nulls} WHERE false",
            args={"value": partition_dir.prefix[-1]},
            siblings=siblings_df,
        )
