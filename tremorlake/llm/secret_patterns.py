"""Credential patterns and extraction of candidate secrets from text."""

import hashlib
import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tremorlake.llm.arrays import split_batches


class Detector(NamedTuple):
    """A detection rule. The `value` group of `pattern` captures a credential of at least `min_length` characters.

    `hint` is an RE2 prefilter: only texts that match it can match `pattern`, so only those are decoded and searched.
    """

    kind: str
    hint: str
    pattern: str
    min_length: int = 1


_ASSIGNMENT = r"""(?i)(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]"""
# Documented access token prefixes of widely used services.
_TOKEN_PREFIXES = (
    "(?:gh[pousr]_|github_pat_|glpat-|xox[abprs]-|[sr]k_live_|AIza|npm_|pypi-|hf_)"
)

# Candidates from these detectors are always reported.
BASE_DETECTORS = (
    Detector(
        "assign",
        _ASSIGNMENT,
        _ASSIGNMENT + r"""\x20*["']?(?P<value>[A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    Detector("access", "AKIA", "(?P<value>AKIA[A-Z0-9]+)", 20),
    Detector("hex", "[0-9a-f]{24}", "(?P<value>[0-9a-f]{24,})"),
)
# These patterns are broader, so a candidate is reported only if the ownership and content checks classify it as live.
WIDE_DETECTORS = (
    Detector(
        "service_token", _TOKEN_PREFIXES, rf"\b(?P<value>{_TOKEN_PREFIXES}[\w-]{{20,}})"
    ),
    Detector(
        "web_token", "eyJ", r"(?<![\w-])(?P<value>eyJ[\w-]++\.[\w-]++\.[\w-]{16,})"
    ),
    Detector("bearer", "(?i)bearer ", r"(?i)\bbearer +(?P<value>[\w.~+/=-]{20,})"),
    Detector("url_password", r"://[^\s/]*@", r"://[^\s/:@]*+:(?P<value>[^\s/@]++)@", 6),
    Detector(
        "private_key",
        "PRIVATE KEY-----",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----(?P<value>[\w+/=\s\\]{64,})",
    ),
    Detector("random", "[A-Za-z0-9+/]{32}", "(?P<value>[A-Za-z0-9+/]{32,}={0,2})"),
)
DETECTORS = (*BASE_DETECTORS, *WIDE_DETECTORS)

CANDIDATE_SCHEMA = pa.schema(
    {
        "kind": pa.string(),
        **dict.fromkeys(["start", "end", "value_start", "value_end"], pa.int64()),
        "secret_hash": pa.binary(),
        "looks_live": pa.bool_(),
    }
)

_CHUNK_BYTES = 1 << 20
_PLACEHOLDER = re.compile(
    r"example|sample|dummy|change_?me|placeholder|your[_-]|xxxx|password|[${<]",
    re.IGNORECASE,
)
_MIN_BITS_PER_CHARACTER = 2.5
_RANDOM_BITS_PER_CHARACTER = 4.2


def find_candidates(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Emit one row per candidate secret and drop `text`. Offsets are in code points; values are always hashed."""
    for chunk in split_batches(batches, "text", _CHUNK_BYTES):
        candidates = [
            (row, *candidate)
            for detector in DETECTORS
            for row in np.flatnonzero(
                pc.match_substring_regex(chunk["text"], detector.hint).fill_null(False)
            )
            for candidate in _matches(
                detector, chunk["text"][row].as_py().decode(errors="replace")
            )
        ]
        if candidates:
            row_indices, *columns = zip(*candidates)
            passthrough = chunk.drop_columns("text").take(np.array(row_indices))
            arrays = [
                pa.array(values, field.type)
                for values, field in zip(columns, CANDIDATE_SCHEMA)
            ]
            yield pa.record_batch(
                [*passthrough.columns, *arrays],
                [*passthrough.schema.names, *CANDIDATE_SCHEMA.names],
            )


def _matches(detector: Detector, text: str) -> Iterator[tuple]:
    for match in re.finditer(detector.pattern, text, re.ASCII):
        value = match["value"]
        if len(value) >= detector.min_length and (
            detector.kind != "random" or _looks_random(value)
        ):
            looks_live = _entropy(
                value
            ) >= _MIN_BITS_PER_CHARACTER and not _PLACEHOLDER.search(value)
            digest = hashlib.blake2b(value.encode(), digest_size=16).digest()
            yield detector.kind, *match.span(), *match.span("value"), digest, looks_live


def _looks_random(value: str) -> bool:
    has_all_char_classes = all(
        re.search(char_class, value) for char_class in ("[a-z]", "[A-Z]", "[0-9]")
    )
    return has_all_char_classes and _entropy(value) >= _RANDOM_BITS_PER_CHARACTER


def _entropy(value: str) -> float:
    return -sum(
        count / len(value) * math.log2(count / len(value))
        for count in Counter(value).values()
    )
