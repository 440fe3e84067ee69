"""Test data builders. All events, names and addresses are fictional."""

import json
from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from pathlib import Path
from urllib.parse import parse_qs, urlsplit

from pyspark.sql import DataFrame, SparkSession

from tremorlake.functions.times import (
    HOUR_PARTITION_COLUMNS,
    HOUR_PARTITION_SCHEMA,
    instant,
    format_millis,
)
from tremorlake.session import (
    as_schema,
    create_local_dataframe,
    register_module_by_value,
)
from tremorlake.sources.features import EVENT_PROPERTIES
from tremorlake.sources.feed import event_versions
from tremorlake.sources.service import RESPONSE_SCHEMA
from tremorlake.sources.transport import Reply
from tremorlake.tables.table import Table

register_module_by_value(__name__)

FEED_SCHEMA = (
    "message_id bigint, catalog_name string, published_at bigint, id string, "
    f"geometry struct<type: string, coordinates: array<double>>, properties {EVENT_PROPERTIES.simpleString()}"
)
STORED_SCHEMA = (
    "id string, geometry string, time bigint, updated bigint, mag double, felt bigint, "
    f"{HOUR_PARTITION_SCHEMA}, extracted_at string"
)

NAN = float("nan")


def at(time_of_day: str) -> int:
    """Return the timestamp for the given time on 1 January 2024."""
    return instant(f"2024-01-01T{time_of_day}")


def create_df(
    spark: SparkSession, schema: str, records: Iterable[Mapping]
) -> DataFrame:
    """Create a DataFrame from dictionaries, filling missing fields with null."""
    columns = as_schema(schema).names
    return create_local_dataframe(
        spark, [[record.get(name) for name in columns] for record in records], schema
    )


def make_feed_message(
    message_id: int,
    id: str | None,
    *,
    catalog="aa",
    published_at=0,
    position=None,
    **properties,
) -> dict:
    """Build an event feed row."""
    geometry = (
        None if position is None else {"type": "Point", "coordinates": list(position)}
    )
    envelope = {
        "message_id": message_id,
        "catalog_name": catalog,
        "published_at": published_at,
    }
    return {
        **envelope,
        "id": id,
        "geometry": geometry,
        "properties": properties or None,
    }


def create_feed_df(spark: SparkSession, *messages: Mapping) -> DataFrame:
    return create_df(spark, FEED_SCHEMA, messages)


def versions_of(spark: SparkSession, *messages: Mapping) -> DataFrame:
    return event_versions(create_feed_df(spark, *messages))


def make_stored_row(
    id: str | None, time: int | None, filed_at: int | None = None, **values
) -> dict:
    """Build an events table row in the hourly partition for `filed_at`, which defaults to `time`."""
    ts = format_millis(time if filed_at is None else filed_at)
    partition = dict(
        zip(HOUR_PARTITION_COLUMNS, (ts[:4], ts[5:7], ts[8:10], ts[11:13]), strict=True)
    )
    return {
        "id": id,
        "time": time,
        "geometry": "None",
        "extracted_at": "2024-01-02T00:00:00",
        **partition,
        **values,
    }


def create_stored_df(spark: SparkSession, *rows: Mapping) -> DataFrame:
    return create_df(spark, STORED_SCHEMA, rows)


def feature(id: str | None, **properties) -> dict:
    return {"id": id, "geometry": None, "properties": properties}


def make_events_response(*features: object, **fields) -> dict:
    body = json.dumps({"features": features})
    return {
        "endpoint": "query",
        "content_type": "application/json",
        "body": body,
        **fields,
    }


def make_list_response(endpoint: str, *names: str, **fields) -> dict:
    tag = endpoint.capitalize()[:-1]
    body = f"<List>{''.join(f'<{tag}>{name}</{tag}>' for name in names)}</List>"
    return {
        "endpoint": endpoint,
        "content_type": "application/xml",
        "body": body,
        **fields,
    }


def responses_of(spark: SparkSession, *replies: Mapping) -> DataFrame:
    """Create a DataFrame of raw responses, defaulting to sequential ids from 1 and HTTP status 200."""
    defaults = {"collector_id": 1, "run_at": at("12:00"), "http_status": 200}
    records = [
        {"response_id": response_id, **defaults, **reply}
        for response_id, reply in enumerate(replies, start=1)
    ]
    return create_df(spark, RESPONSE_SCHEMA, records)


def list_files_by_partition(table: Table) -> dict[str, set[str]]:
    """Return the table's data file names, keyed by slash-separated partition values."""
    files: dict[str, set[str]] = {}
    for path in Path(table.path).rglob("part-*.parquet"):
        partition_key = "/".join(
            part.partition("=")[2] for part in path.relative_to(table.path).parent.parts
        )
        files.setdefault(partition_key, set()).add(path.name)
    return files


@dataclass(frozen=True)
class FakeTransport:
    """Simulate the service with a fixed list of features. Requests containing any `failing` substring time out."""

    features: tuple[dict, ...]
    failing: tuple[str, ...] = ()
    takes_offsets: bool = True

    def __call__(self, request: Mapping, timeout: float) -> Reply:
        if any(substring in request["request"] for substring in self.failing):
            raise TimeoutError
        if request["endpoint"] != "query":
            return Reply(
                200,
                "application/xml",
                make_list_response(request["endpoint"], "aa", "bb")["body"],
            )
        params = {
            name: values[0]
            for name, values in parse_qs(urlsplit(request["request"]).query).items()
        }
        start = request["window_start"]
        end = request["window_end"]
        matching = [
            item
            for item in self.features
            if start <= item["properties"].get("time", start) <= end
            and item["properties"]["mag"] >= float(params["minmagnitude"])
        ]
        offset = int(params.get("offset", 1)) - 1 if self.takes_offsets else 0
        return Reply(
            200,
            "application/json",
            json.dumps({"features": matching[offset:][: int(params["limit"])]}),
        )
