"""A streaming source that uses timestamps as offsets. Each micro-batch has one row containing the poll time."""

import time
from collections.abc import Iterator

from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition
from pyspark.sql.types import StructType

from tremorlake.session import register_module_by_value

register_module_by_value(__name__)


class PollClock(DataSource):
    """Emits one `run_at` row per poll. The `clock` option overrides the system time with a fixed timestamp."""

    @classmethod
    def name(cls) -> str:
        return "poll_clock"

    def schema(self) -> str:
        return "run_at bigint"

    def streamReader(self, schema: StructType) -> DataSourceStreamReader:
        return _PollClockReader(self.options.get("clock"))


class _PollClockReader(DataSourceStreamReader):
    def __init__(self, clock: str | None):
        self._clock = clock

    def initialOffset(self) -> dict:
        return {"time": None}

    def latestOffset(self) -> dict:
        return {
            "time": int(self._clock) if self._clock else time.time_ns() // 1_000_000
        }

    def partitions(self, start: dict, end: dict) -> list[InputPartition]:
        return [InputPartition((end["time"],))]

    def read(self, partition: InputPartition) -> Iterator[tuple]:
        yield partition.value
