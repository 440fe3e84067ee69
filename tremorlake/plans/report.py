"""Status reporting for ingestion runs."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set, sort_array

from tremorlake.outcomes import OK


@dataclass(frozen=True)
class RunReport:
    """Ingestion results. `outcomes` has one row per run and dataset, with at least the fields of `Outcome`.

    `error` is the exception that aborted the events load, if any.
    """

    outcomes: DataFrame
    error: Exception | None = None

    @cached_property
    def not_ok(self) -> list[str]:
        """Sorted names of the datasets that were empty or failed in any run."""
        unsuccessful_df = self.outcomes.filter(col("status") != OK)
        return unsuccessful_df.agg(sort_array(collect_set("entity"))).first()[0]

    @property
    def all_ok(self) -> bool:
        return not self.not_ok
