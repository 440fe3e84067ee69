"""Full refresh of the catalog and contributor tables."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, explode

from tremorlake.functions.times import now, format_timestamp_column
from tremorlake.outcomes import FAILED, OK, OVERWRITE, Outcome
from tremorlake.scratch import staged
from tremorlake.session import use_small_arrow_batches
from tremorlake.sources.responses import LookupSpec, decode_responses
from tremorlake.tables.lake import Lake


def refresh_lookup(lake: Lake, spec: LookupSpec, responses: DataFrame) -> Outcome:
    """Refresh a lookup table from the latest valid raw response and record the outcome in the run log."""
    outcome = replace_lookup(
        lake, spec, decode_responses(responses.filter(col("endpoint") == spec.entity))
    )
    lake.run_log.record(outcome)
    return outcome


def replace_lookup(lake: Lake, spec: LookupSpec, decoded_df: DataFrame) -> Outcome:
    """Overwrite the table's data and schema with the latest valid response. Leave it unchanged if there is none."""
    candidates_df = decoded_df.filter(col("endpoint") == spec.entity).select(
        "run_at", "response_id", "status", "entries"
    )
    latest_df = candidates_df.orderBy(
        desc(col("status") == OK), desc("run_at"), desc("response_id")
    ).limit(1)
    with use_small_arrow_batches(lake.spark), staged(latest_df) as staged_df:
        run_at, status = staged_df.select("run_at", "status").first() or (now(), FAILED)
        if status != OK:
            return Outcome(spec.entity, run_at, OVERWRITE, status)
        audit_columns = (
            [format_timestamp_column("run_at").alias("extracted_at")]
            if spec.stamped
            else []
        )
        write_result = lake.table(spec.entity).overwrite(
            staged_df.select(explode("entries").alias(spec.column), *audit_columns)
        )
    return Outcome(spec.entity, run_at, OVERWRITE, OK, write_result.rows)
