"""Split a GeoJSON document into one raw JSON string per feature.

Spark's built-in JSON functions cannot do this. They reformat numbers, so quarantined records would differ from the raw
input, and they cannot parse documents over the variant size limit. After the split, Spark parses each feature
separately.
"""

import json
import re
from collections.abc import Callable
from functools import partial

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_type

from tremorlake.session import register_module_by_value

register_module_by_value(__name__)

_SPLIT_RESULT_TYPE = pa.struct(
    {"features": pa.list_(pa.string()), "respelt_features": pa.list_(pa.string())}
)
_WHITESPACE = re.compile(r"[ \t\n\r]*")


def split_features(document: Column) -> Column:
    """Return a struct of `features` and `respelt_features`, or null if the document is not exactly one JSON value.

    `features` holds the elements of the document's features array verbatim. It is empty if there is no such array,
    and null if the document is not an object. JSON allows duplicate keys (the last value wins), but Spark does not.
    For each feature with duplicate keys, `respelt_features` holds a deduplicated copy at the same index.

    Evaluate the column inside `use_small_arrow_batches` so that a worker holds only a few documents at a time.
    """
    # Marked nondeterministic so that a filter on the result does not split each document a second time.
    return arrow_udf(
        _split_batch, from_arrow_type(_SPLIT_RESULT_TYPE)
    ).asNondeterministic()(document.cast("binary"))


def _split_batch(documents: pa.Array) -> pa.Array:
    results = [
        _split_document(document.as_buffer()) if document.is_valid else None
        for document in documents
    ]
    # Arrow's default memory pool would retain the largest document's allocation for the lifetime of the worker.
    return pa.array(results, _SPLIT_RESULT_TYPE, memory_pool=pa.system_memory_pool())


def _split_document(content: pa.Buffer) -> dict | None:
    try:
        return _FeatureSplitter(str(content, errors="replace")).parts()
    except (ValueError, IndexError, RecursionError):
        return None


class _FeatureSplitter:
    """Scanner for the top two levels of a document. Python's JSON decoder validates every nested value."""

    def __init__(self, text: str):
        self._text = text
        self._features = None
        self._respelt = {}
        self._repeats = []
        # A bound method would create a reference cycle, keeping the whole document in memory until the next GC run.
        duplicate_key_hook = partial(_record_duplicate_keys, self._repeats)
        self._decoder = json.JSONDecoder(
            object_pairs_hook=duplicate_key_hook,
            parse_int=len,
            parse_constant=_raise_invalid_json,
        )

    def parts(self) -> dict:
        start = self._skip(0)
        if self._text[start] == "{":
            self._features = []
        end = (
            self._value(start)
            if self._features is None
            else self._items(start, "}", self._member)
        )
        if self._skip(end) < len(self._text):
            _raise_invalid_json("text after the document")
        normalized_features = [
            self._respelt.get(index)
            for index in range(max(self._respelt, default=-1) + 1)
        ]
        return {"features": self._features, "respelt_features": normalized_features}

    def _items(
        self, start: int, closing_char: str, parse_item: Callable[[int], int]
    ) -> int:
        pos = self._skip(start + 1)
        if self._text[pos] != closing_char:
            while self._text[pos := self._skip(parse_item(pos))] == ",":
                pos = self._skip(pos + 1)
        return self._after(closing_char, pos)

    def _member(self, start: int) -> int:
        self._after('"', start)
        key, end = self._decoder.raw_decode(self._text, start)
        pos = self._skip(self._after(":", self._skip(end)))
        if key == "features":
            self._features, self._respelt = [], {}
            if self._text[pos] == "[":
                return self._items(pos, "]", self._feature)
        return self._value(pos)

    def _feature(self, start: int) -> int:
        self._repeats.clear()
        text = self._text[start : self._value(start)]
        if self._repeats:
            self._respelt[len(self._features)] = _serialize_json(
                json.loads(text, parse_int=str.encode, parse_float=str.encode)
            )
        self._features.append(text.encode())
        return start + len(text)

    def _value(self, start: int) -> int:
        return self._decoder.raw_decode(self._text, start)[1]

    def _after(self, expected_char: str, pos: int) -> int:
        return (
            pos + 1
            if self._text[pos] == expected_char
            else _raise_invalid_json(self._text[pos])
        )

    def _skip(self, pos: int) -> int:
        return _WHITESPACE.match(self._text, pos).end()


def _record_duplicate_keys(duplicate_flags: list[bool], pairs: list[tuple]) -> None:
    if len(dict(pairs)) < len(pairs):
        duplicate_flags.append(True)


def _raise_invalid_json(found: str) -> None:
    raise ValueError(f"Not JSON: {found}")


def _serialize_json(value: object) -> str:
    """Serialize a decoded value to JSON. Numbers are passed as raw bytes to preserve their original formatting."""
    if isinstance(value, dict):
        return (
            "{"
            + ",".join(
                f"{json.dumps(key)}:{_serialize_json(item)}"
                for key, item in value.items()
            )
            + "}"
        )
    if isinstance(value, list):
        return "[" + ",".join(map(_serialize_json, value)) + "]"
    return value.decode() if isinstance(value, bytes) else json.dumps(value)
