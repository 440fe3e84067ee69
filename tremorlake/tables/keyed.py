"""A merge-on-read table with one current row per key, where an upsert writes only the changed rows."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tremorlake.operators.latest import latest_per_key
from tremorlake.tables.table import Table


@dataclass(frozen=True)
class KeyedTable:
    """Upserts are appended with an increasing `change_no`, and reads return the latest row per key."""

    table: Table
    keys: Sequence[str]
    schema: str
    compact_every: int = 500

    def update(self, df: DataFrame) -> None:
        """Upsert one row per key. Every `compact_every` versions, compact the table to remove superseded rows."""
        definition = self.table.definition()
        change_no = definition.version + 1 if definition else 1
        self.table.append(
            df.withColumn("change_no", lit(change_no).cast("bigint")).hint("rebalance")
        )
        if change_no % self.compact_every == 0:
            self.table.overwrite(self._latest())

    def read(self) -> DataFrame:
        return self._latest().drop("change_no")

    def _latest(self) -> DataFrame:
        return latest_per_key(
            self.table.read_as(f"{self.schema}, change_no bigint"),
            self.keys,
            ["change_no"],
        )
