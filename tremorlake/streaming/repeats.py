"""Deduplication for streaming DataFrames."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import current_timestamp


def deduplicate_stream(
    stream: DataFrame, keys: Sequence[str], state_ttl: str | None = None
) -> DataFrame:
    """Emit one row per key, no matter how late duplicates arrive. Null is treated as a regular key value.

    To bound the state, set `state_ttl` to a processing-time interval such as `7 days`. A duplicate that arrives
    after its key has expired is emitted again, but a new key is never dropped as late data.

    A streaming `dropDuplicates` shuffles every duplicate to the task that owns the key. Deduplicating each Arrow
    batch before the shuffle keeps a heavily duplicated message from causing skew.
    """
    keys = list(keys)

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed_keys = pa.table(batch.select(keys)).append_column(
                "_row", pa.array(np.arange(batch.num_rows))
            )
            first_indices = indexed_keys.group_by(keys, use_threads=False).aggregate(
                [("_row", "min")]
            )["_row_min"]
            yield batch.take(first_indices.combine_chunks())

    locally_deduplicated = stream.mapInArrow(deduplicate_batches, stream.schema)
    if state_ttl is None:
        return locally_deduplicated.dropDuplicates(keys)
    watermarked = locally_deduplicated.withColumn(
        "_arrived", current_timestamp()
    ).withWatermark("_arrived", state_ttl)
    return watermarked.dropDuplicatesWithinWatermark(keys).drop("_arrived")
