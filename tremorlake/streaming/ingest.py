"""Streaming ingestion jobs for the bronze tables."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    explode,
    max_by,
    posexplode,
    struct,
    when,
)
from pyspark.sql.types import StructType

from tremorlake.functions.times import (
    HOUR_PARTITION_COLUMNS,
    HOUR_MS,
    with_hour_partitions,
    floor_to,
    now,
    format_timestamp_column,
)
from tremorlake.outcomes import OK
from tremorlake.plans.quarantine import set_aside
from tremorlake.scratch import staged
from tremorlake.session import run_concurrently
from tremorlake.sources.extract import extract_events
from tremorlake.sources.features import EVENT_PROPERTIES
from tremorlake.sources.feed import VERSION_ORDER, event_struct, meets_min_magnitude
from tremorlake.sources.request import EVENTS_ENDPOINT, MIN_MAGNITUDE
from tremorlake.sources.responses import LOOKUP_SPECS, LookupSpec, decode_list_responses
from tremorlake.streaming.repeats import deduplicate_stream
from tremorlake.streaming.runner import Job, append_exactly_once, foreach_batch_sink
from tremorlake.tables.lake import Lake
from tremorlake.tables.partitions import collect_partitions
from tremorlake.tables.table import Table

REJECTED_MESSAGES = "rejected_messages"


def upsert_events(
    versions: DataFrame,
    lake: Lake,
    columns: Sequence[str],
    min_magnitude: float = MIN_MAGNITUDE,
) -> Job:
    """Maintain one row per event in the events table: `columns` of its latest version, if it meets `min_magnitude`.

    The state tracks each event's latest version, even if that version is not stored, so a stale one is never restored.
    It also tracks the hourly partitions the event has appeared in, so a batch reads only those instead of the whole
    table. Payloads are kept out of the state, as they are only needed in the batch that contains the latest version.
    """
    is_valid = col("id").isNotNull() & col("time").isNotNull()
    meets_threshold = meets_min_magnitude(min_magnitude)
    incoming = versions.filter(is_valid).select(
        "id",
        struct(*VERSION_ORDER).alias("version"),
        when(meets_threshold, floor_to("time", HOUR_MS)).alias("hour"),
        when(meets_threshold, event_struct(columns)).alias("event"),
    )
    states = incoming.groupBy("id").agg(
        F.max("version").alias("newest"), collect_set("hour").alias("hours")
    )

    def process_batch(batch: DataFrame) -> None:
        per_event = batch.groupBy("id").agg(
            (F.max("version") == F.max("newest")).alias("newest_arrived"),
            max_by("event", "version").alias("event"),
            F.max("hours").alias("hours"),
        )
        with staged(
            per_event.filter("newest_arrived AND array_size(hours) > 0")
        ) as changes:
            partitions = collect_partitions(
                with_hour_partitions(changes.select(explode("hours").alias("time"))),
                HOUR_PARTITION_COLUMNS,
            )
            events = with_hour_partitions(
                changes.filter(col("event").isNotNull()).select("id", "event.*"), now()
            )
            lake.hourly_table().replace_keys(
                changes.select("id"), events, within=partitions
            )

    return {
        "events": foreach_batch_sink(
            states.unionByName(incoming.drop("hour"), allowMissingColumns=True),
            process_batch,
            "update",
        ),
        "rejects": append_exactly_once(
            versions.filter(~is_valid), lake.quarantine(REJECTED_MESSAGES)
        ),
    }


def append_deduplicated_versions(
    versions: DataFrame, table: Table, state_ttl: str | None = None
) -> Job:
    """Append one immutable row per `id` and `updated` to `table`. See `deduplicate_stream` for `state_ttl`."""
    deduplicated = deduplicate_stream(
        versions.dropna(subset="id"), ["id", "updated"], state_ttl
    )
    return {"versions": append_exactly_once(deduplicated, table)}


def ingest_responses(
    responses: DataFrame, lake: Lake, schema: StructType | None = EVENT_PROPERTIES
) -> Job:
    """Append the features of each events response to the events table and quarantine invalid records.

    Rows are identified by response and position, so replaying a batch after a crash appends only the missing rows.
    If `schema` is None, the property schema is inferred for each batch.
    """
    table = lake.hourly_table()

    def process_batch(batch: DataFrame) -> None:
        with extract_events(batch, schema, table.schema()) as extraction:
            write_events = partial(
                table.append_new, extraction.events(), extraction.position
            )
            run_concurrently(
                lake.spark, write_events, partial(set_aside, lake, extraction)
            )

    return {
        "events": foreach_batch_sink(
            responses.filter(col("endpoint") == EVENTS_ENDPOINT), process_batch
        )
    }


def refresh_lookups(responses: DataFrame, lake: Lake) -> Job:
    """Refresh both lookup tables from their latest valid response, regardless of arrival order.

    Rows record their source response, and a table is only overwritten by a newer one.
    """
    order_columns = ["run_at", "response_id"]
    valid_responses = (
        decode_list_responses(responses)
        .filter(col("status") == OK)
        .select("endpoint", *order_columns, "entries")
    )

    def refresh_lookup(spec: LookupSpec, batch: DataFrame) -> None:
        table = lake.table(spec.entity)
        table.recover()
        incoming_version = (
            batch.filter(col("endpoint") == spec.entity)
            .agg(F.max(struct(*order_columns)))
            .first()[0]
        )
        stored_version = (
            table.read_as(batch.select(*order_columns).schema).dropna().first()
        )
        if incoming_version is not None and (
            stored_version is None or stored_version < incoming_version
        ):
            latest_response = batch.filter(
                col("response_id") == incoming_version["response_id"]
            ).limit(1)
            entries = latest_response.select(
                posexplode("entries").alias("entry_no", spec.column), *order_columns
            )
            audit_columns = (
                {"extracted_at": format_timestamp_column("run_at")}
                if spec.stamped
                else {}
            )
            table.overwrite(
                entries.withColumns({"entry_no": col("entry_no") + 1, **audit_columns})
            )

    def process_batch(batch: DataFrame) -> None:
        run_concurrently(
            lake.spark, *[partial(refresh_lookup, spec, batch) for spec in LOOKUP_SPECS]
        )

    return {"lookups": foreach_batch_sink(valid_responses, process_batch)}
