"""Data lake layout: every table is stored at `root/layer/api/entity`."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import SparkSession

from tremorlake.functions.times import HOUR_PARTITION_COLUMNS
from tremorlake.scratch import ScratchFolder
from tremorlake.tables.state import CursorStore, RunLog
from tremorlake.tables.table import Table

EVENTS = "events"


@dataclass(frozen=True)
class Lake:
    """The tables for one source API under `root`, which can be on any file system accessible to Spark.

    The layers are `landing` (raw responses), `bronze` (ingested rows), `silver` (curated tables),
    `quarantine` (rejected data) and `state` (cursors and logs). `folders` overrides the directory name
    of any layer or entity.
    """

    spark: SparkSession
    root: str
    api: str = "seismic_api"
    collector_id: int = 0
    folders: Mapping[str, str] = field(default_factory=dict)

    @classmethod
    def in_scratch(cls, spark: SparkSession) -> "Lake":
        """Create an empty lake in the shared scratch directory."""
        return cls(spark, ScratchFolder(spark, "lake").path)

    def path(self, layer: str, entity: str) -> str:
        layer, entity = (self.folders.get(name, name) for name in (layer, entity))
        return f"{self.root.rstrip('/')}/{layer}/{self.api}/{entity}"

    def table(
        self,
        entity: str,
        partition_by: Sequence[str] | None = None,
        layer: str = "bronze",
    ) -> Table:
        return Table(self.spark, self.path(layer, entity), partition_by)

    def hourly_table(self, entity: str = EVENTS) -> Table:
        """Return a bronze table partitioned by year, month, day and hour."""
        return self.table(entity, HOUR_PARTITION_COLUMNS)

    def quarantine(
        self, entity: str, partition_by: Sequence[str] | None = None
    ) -> Table:
        return self.table(entity, partition_by, layer="quarantine")

    @property
    def cursors(self) -> CursorStore:
        return CursorStore(self.table("cursors", layer="state"))

    @property
    def run_log(self) -> RunLog:
        return RunLog(self.table("run_audit", layer="state"), self.collector_id)
