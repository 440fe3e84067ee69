"""Source mixing to target weights by Poisson resampling, using only DataFrame operations.

A source's sampling rate is its target size in the output divided by its input size. Each document's copy count is drawn
from a Poisson distribution with that mean, using inverse transform sampling on a hash of its ID. The counts and the
final order depend only on the seed and the data, so results are deterministic across partitionings and retries.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    ceil,
    coalesce,
    col,
    create_map,
    element_at,
    explode,
    floor,
    greatest,
    length,
    lit,
    nanvl,
    sequence,
    shiftrightunsigned,
    size,
    sqrt,
    struct,
    transform,
    try_element_at,
    when,
    xxhash64,
)

from tremorlake.llm.frames import let, store

_ADDED_COLUMNS = ("copy_index", "shuffle_key")


def fixed_weights(weights: Mapping[str | None, float]) -> Column:
    """Look up weights by source name, with None as the key for null sources. Unlisted sources get no weight."""
    pairs = [
        lit(item)
        for name, weight in weights.items()
        if name is not None
        for item in (name, float(weight))
    ]
    source_weight = try_element_at(
        create_map(*pairs).cast("map<string, double>"), col("source")
    )
    return when(col("source").isNull(), float(weights.get(None, 0))).otherwise(
        source_weight
    )


def tempered_weights(exponent: float = 0.5) -> Column:
    """Weight each source by its size raised to `exponent`: 1 keeps the original proportions, and 0 is uniform."""
    return F.pow("size", lit(float(exponent)))


def compute_sampling_rates(
    documents: DataFrame, weight: Column, epochs: float = 1.0
) -> DataFrame:
    """Compute the `size`, `target_share` of the output and sampling `rate` for each `source`.

    `weight` is an expression over `source` and `size`. Null and negative weights are treated as zero, and the rest are
    normalized to sum to one over the sources present. Sizes are in characters, plus one for the end of each
    document. The target output size is `epochs` times the input size.
    """
    if epochs < 0:
        raise ValueError("The number of epochs must not be negative.")
    sizes = documents.groupBy("source").agg(
        F.sum(coalesce(length("text"), lit(0)) + 1).alias("size")
    )
    sources = store(
        sizes.withColumn(
            "weight", greatest(nanvl(weight.cast("double"), lit(0.0)), lit(0.0))
        )
    )
    total_size, total_weight = sources.agg(F.sum("size"), F.sum("weight")).first()
    share = col("weight") / (total_weight or 1.0)
    rate = share * float(epochs * (total_size or 0)) / col("size")
    return sources.select(
        "source", "size", share.alias("target_share"), rate.alias("rate")
    )


def mix_sources(
    documents: DataFrame, weight: Column, epochs: float = 1.0, seed: int = 0
) -> DataFrame:
    """Resample documents so that each source meets its target share in expectation, then shuffle them globally.

    See `compute_sampling_rates` for the arguments. Returns the columns of `documents`, followed by a zero-based
    `copy_index` and the sort key `shuffle_key`. Existing columns with either name are replaced.

    Null is treated as a separate source, and null or empty text has size one. Rows with a null `doc_id` are sampled by
    a hash of their text. Duplicate rows get the same copy count. Empty input or all-zero weights produce no rows.
    """
    rates = compute_sampling_rates(documents, weight, epochs).filter("rate > 0")
    source_cdfs = store(
        rates.select("source", build_poisson_cdf(col("rate")).alias("poisson"))
    )
    sampling_key = coalesce(col("doc_id").cast("bigint"), xxhash64("text"))
    rows = documents.select(
        struct("*").alias("row"), xxhash64(lit(seed), sampling_key).alias("draw")
    )
    uniform = shiftrightunsigned("draw", 11) / 2.0**53
    copies = (
        rows.join(source_cdfs, col("row.source").eqNullSafe(col("source")))
        .select(
            "row", "draw", poisson_quantile(col("poisson"), uniform).alias("n_copies")
        )
        .filter("n_copies > 0")
        .withColumn("copy_index", explode(sequence(lit(0), col("n_copies") - 1)))
        .withColumn("shuffle_key", xxhash64("draw", "copy_index"))
    )
    input_columns = [
        col("row")[name].alias(name)
        for name in documents.columns
        if name.lower() not in _ADDED_COLUMNS
    ]
    return copies.orderBy("shuffle_key").select(*input_columns, *_ADDED_COLUMNS)


def build_poisson_cdf(mean: Column) -> Column:
    """Build a Poisson CDF for a positive mean: `below` holds the cumulative probabilities starting at count `first`.

    The table covers ten standard deviations on either side of the mean; the remaining tail mass is below the resolution
    of a 53-bit uniform sample. Masses are computed relative to the first count to avoid underflow for large means.
    """
    min_count = greatest(floor(mean - 10 * sqrt(mean)), lit(0))
    counts = sequence(min_count + 1, ceil(mean + 10 * sqrt(mean) + 20))

    def accumulate(acc: Column, count: Column) -> Column:
        mass = acc["mass"] * mean / count
        totals = array_append(acc["totals"], element_at(acc["totals"], -1) + mass)
        return struct(mass.alias("mass"), totals.alias("totals"))

    def normalize(acc: Column) -> Column:
        return transform(
            acc["totals"], lambda total: total / element_at(acc["totals"], -1)
        )

    initial = struct(lit(1.0).alias("mass"), array(lit(1.0)).alias("totals"))
    return struct(
        min_count.alias("first"),
        aggregate(counts, initial, accumulate, normalize).alias("below"),
    )


def poisson_quantile(cdf: Column, uniform: Column) -> Column:
    """Return the smallest count whose cumulative probability exceeds `uniform`, in [0, 1). See `build_poisson_cdf`."""
    return cdf["first"] + let(
        uniform,
        lambda draw: size(F.filter(cdf["below"], lambda cum_prob: cum_prob <= draw)),
    )
