"""Deduplicate rows by key, keeping the latest."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import max_by, struct

from tremorlake.functions.values import quoted


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return the row with the greatest `order_cols` values for each key. Nulls sort lowest.

    With partial aggregation, each task shuffles only one row per key, so hot keys do not cause skew.
    """
    value_cols = [quoted(name) for name in df.columns if name not in keys]
    latest = df.groupBy(*keys).agg(
        max_by(struct(*value_cols), struct(*order_cols)).alias("_latest")
    )
    return latest.select(*keys, "_latest.*")
