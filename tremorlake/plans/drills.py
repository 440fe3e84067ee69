"""Lakes with injected faults, for testing load recovery before a real outage occurs."""

from pyspark.sql import DataFrame

from tremorlake.plans.incremental import IncrementalLoad, LoadFailedError, LoadResult
from tremorlake.tables.lake import EVENTS, Lake
from tremorlake.tables.state import CursorStore
from tremorlake.tables.table import Table, WriteResult


class SimulatedOutageError(OSError):
    """The fault injected by a recovery drill."""


class _ReadOnlyTable(Table):
    def append(self, df: DataFrame) -> WriteResult:
        raise SimulatedOutageError(f"{self.path} takes no writes during this drill.")

    replace_partitions = append


class LakeWithTableOutage(Lake):
    """A lake where loads fail before writing any data."""

    def hourly_table(self, entity: str = EVENTS) -> Table:
        return _ReadOnlyTable(self.spark, super().hourly_table(entity).path)


class LakeWithCursorOutage(Lake):
    """A lake where loads fail after writing their rows but before saving the cursor."""

    @property
    def cursors(self) -> CursorStore:
        return CursorStore(_ReadOnlyTable(self.spark, super().cursors.table.path))


def run_drill(load: IncrementalLoad, run_at: int) -> LoadResult:
    """Run a load and return its possibly partial result. Re-raise any failure other than the simulated outage."""
    try:
        return load.run(run_at)
    except LoadFailedError as failure:
        if isinstance(failure.__cause__, SimulatedOutageError):
            return failure.result
        raise
