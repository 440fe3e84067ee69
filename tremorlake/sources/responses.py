"""Validate raw responses and decode their bodies.

A response row has at least `endpoint`, `http_status`, `content_type` and `body`. Decoding replaces
the body with these columns:

- `body_format`: `json`, `xml` or null. Detected from the content type, falling back to XML if the body starts with `<`.
- `reason`: the first failure that applies out of `no_response`, `http_error`, `unknown_format`, `parse_error`
  and `wrong_format`; otherwise null.
- `status`: `failed` if there is a reason, otherwise `empty` or `ok` depending on `n_items`.
- `features` and `respelt_features` (see `split_features`) and `entries` (the names in a lookup list); null on failure.

Materialize the results within `use_small_arrow_batches`, so that a worker holds only a few bodies at a time.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_size, coalesce, col, lit, when

from tremorlake.functions.json_features import split_features
from tremorlake.functions.xml_lists import extract_xml_entries
from tremorlake.outcomes import EMPTY, FAILED, OK
from tremorlake.sources.request import EVENTS_ENDPOINT, row_limit


@dataclass(frozen=True)
class LookupSpec:
    """A lookup list that the service publishes as XML. `entity` is the name of both its endpoint and its table."""

    entity: str
    tag: str
    column: str
    stamped: bool


CATALOGS = LookupSpec("catalogs", tag="Catalog", column="catalog_name", stamped=False)
CONTRIBUTORS = LookupSpec(
    "contributors", tag="Contributor", column="contributor_name", stamped=True
)
LOOKUP_SPECS = (CATALOGS, CONTRIBUTORS)


def succeeded() -> Column:
    """Return whether the service responded with a non-error HTTP status."""
    return coalesce(col("http_status") < 400, lit(False))


def declares_json() -> Column:
    """Return whether the content type is JSON."""
    return col("content_type").contains("application/json")


def is_truncated() -> Column:
    """Return whether a decoded events response reached its row limit and may be missing events."""
    return coalesce(col("n_items") >= row_limit(), lit(False))


def decode_responses(responses: DataFrame) -> DataFrame:
    """Decode responses from any endpoint."""
    tag = when(col("endpoint") == CATALOGS.entity, CATALOGS.tag).otherwise(
        CONTRIBUTORS.tag
    )
    json_body, xml_body = (
        when(col("body_format") == body_format, col("body"))
        for body_format in ("json", "xml")
    )
    parsed_columns = {
        "document": split_features(json_body),
        "entries": extract_xml_entries(xml_body, tag),
    }
    return _with_validation_result(_with_format(responses).withColumns(parsed_columns))


def decode_list_responses(responses: DataFrame) -> DataFrame:
    """Filter to responses from the lookup endpoints and decode them."""
    return decode_responses(
        responses.filter(col("endpoint").isin([spec.entity for spec in LOOKUP_SPECS]))
    )


def decode_event_responses(responses: DataFrame) -> DataFrame:
    """Filter to responses from the events endpoint and decode them."""
    return decode_responses(responses.filter(col("endpoint") == EVENTS_ENDPOINT)).drop(
        "entries"
    )


def _with_format(responses: DataFrame) -> DataFrame:
    content_type = coalesce("content_type", lit(""))
    looks_like_xml = content_type.contains("xml") | col("body").rlike(r"(?U)^\s*<")
    detected_format = when(declares_json(), "json").when(looks_like_xml, "xml")
    return responses.withColumn("body_format", when(succeeded(), detected_format))


def _with_validation_result(responses: DataFrame) -> DataFrame:
    is_json = col("body_format") == "json"
    is_events_endpoint = col("endpoint") == EVENTS_ENDPOINT
    reason = (
        when(col("http_status").isNull(), "no_response")
        .when(~succeeded(), "http_error")
        .when(col("body_format").isNull(), "unknown_format")
        .when(col("document").isNull() & col("entries").isNull(), "parse_error")
        .when(
            when(is_events_endpoint, col("document.features").isNull()).otherwise(
                is_json
            ),
            "wrong_format",
        )
    )
    is_valid = col("reason").isNull()
    n_items = coalesce(array_size("document.features"), array_size("entries"), lit(0))
    result_columns = {
        "status": when(~is_valid, FAILED).when(n_items == 0, EMPTY).otherwise(OK),
        "n_items": when(is_valid, n_items.cast("bigint")),
        "features": when(is_valid, col("document.features")),
        "respelt_features": when(is_valid, col("document.respelt_features")),
        "entries": when(is_valid, col("entries")),
    }
    return (
        responses.withColumn("reason", reason)
        .withColumns(result_columns)
        .drop("body", "document")
    )
