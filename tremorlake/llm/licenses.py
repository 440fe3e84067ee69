"""License detection by hashing canonicalized text, using only DataFrame operations.

Canonicalization follows the SPDX matching guidelines: it lowercases the text, strips whitespace, punctuation, comment
markers, list numbers and copyright lines, and normalizes spelling variants. A text matches a known license if their
canonical digests are equal, so a modified clause never matches and formatting changes are always ignored.
"""

import itertools
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    explode,
    inline,
    lit,
    lower,
    regexp_replace,
    replace,
    sha2,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from tremorlake.llm.frames import let, store
from tremorlake.llm.license_texts import FULL_TEXTS, HEADERS, NOTICE_PREFIXES, NAMES

# Substring replacements that normalize British and American spellings and other equivalent variants.
EQUIVALENT_SPELLINGS = {
    "licence": "license",
    "offence": "offense",
    "practise": "practice",
    "isation": "ization",
    "ise": "ize",
    "yse": "yze",
    "dgement": "dgment",
    "logue": "log",
    "our": "or",
    "centre": "center",
    "artefact": "artifact",
    "programme": "program",
    "whilst": "while",
    "ll": "l",
    "https": "http",
    "&": "and",
}

# Maximum number of known digests to broadcast. Each takes under 100 bytes.
_MAX_BROADCAST_DIGESTS = 200_000

_LINE_START = r"\n[^\p{L}\p{N}\n©]*+"
_COPYRIGHT_LINE = (
    r"(?:copyright[ \t:]*+(?:\(c\)|©|[\[<{]|\d)|©|(?<=\()c\)[ \t]*+\d{4})[^\n]*+"
)
_LIST_NUMBER = r"(?:\d{1,2}|[a-h]|i{1,3})[.)][ \t]"


def canonicalize_lines(text: Column) -> Column:
    """Canonicalize a text while preserving its line breaks."""
    lines = concat(
        lit("\n"), regexp_replace(lower(coalesce(text, lit(""))), "\r\n?", "\n")
    )
    content = regexp_replace(
        lines, f"{_LINE_START}(?:{_COPYRIGHT_LINE}|{_LIST_NUMBER})", "\n"
    )
    stripped = regexp_replace(content, r"[^\p{L}\p{N}&\n]+", "")
    normalized = reduce(
        lambda acc, pair: replace(acc, *map(lit, pair)),
        EQUIVALENT_SPELLINGS.items(),
        stripped,
    )
    return regexp_replace(normalized, r"copyright(\n*)owner", "copyright$1holder")


def canonical_digest(text: Column) -> Column:
    """Return the hex SHA-256 digest of the canonicalized text."""
    return _hash_lines(canonicalize_lines(text))


def load_builtin_licenses(spark: SparkSession) -> DataFrame:
    """Return the built-in full license texts, headers and one-line notices as `license_id` and `text` columns."""

    def build_variants(license_id: str, prefixes: Column, bodies: list[str]) -> Column:
        return struct(lit(license_id), prefixes, _string_array_literal(bodies))

    def build_titles(license_id: str) -> Column:
        names = [
            "",
            *(
                f"{article}{name}"
                for article in ("", "The ")
                for name in NAMES[license_id]
            ),
        ]
        return _string_array_literal(
            [
                "\n".join(lines)
                for lines in itertools.product(names, ["", "All rights reserved."])
            ]
        )

    notice_prefixes = _string_array_literal(NOTICE_PREFIXES)
    variants = [
        *(
            build_variants(license_id, build_titles(license_id), ["\n".join(parts)])
            for license_id, parts in FULL_TEXTS.items()
        ),
        *(
            build_variants(license_id, _string_array_literal([""]), [header])
            for license_id, header in HEADERS.items()
        ),
        *(
            build_variants(license_id, notice_prefixes, [license_id, *names])
            for license_id, names in NAMES.items()
        ),
    ]
    return (
        spark.range(1, numPartitions=1)
        .select(inline(array(*variants)).alias("license_id", "openings", "bodies"))
        .withColumn("opening", explode("openings"))
        .withColumn("body", explode("bodies"))
        .select("license_id", concat_ws("\n", "opening", "body").alias("text"))
    )


def read_license_texts(spark: SparkSession, directory: str) -> DataFrame:
    """Read additional license texts, one per file. Each file name is the license ID with an optional `.txt` suffix."""
    files = spark.read.text(directory, wholetext=True)
    license_id = regexp_replace("_metadata.file_name", r"\.txt$", "")
    return files.select(license_id.alias("license_id"), files.value.alias("text"))


def scan_licenses(documents: DataFrame, known_licenses: DataFrame) -> DataFrame:
    """Match each document's full text, paragraphs and lines against `known_licenses`.

    Returns `doc_id`, the `digest` of the full text, the `license_id` matching the full text (or null), and the sorted
    `licenses` matching the full text or any segment. If several known licenses share a digest, the smallest ID is used.

    Null or empty text gets the digest of the empty string and matches no license. Texts are never truncated. Rows are
    deduplicated by `doc_id` (including null) and digest. Other columns are ignored, and empty input produces an empty
    result.
    """
    license_digests = known_licenses.select(
        "license_id", canonical_digest(col("text")).alias("digest")
    )
    unique_digests = license_digests.groupBy("digest").agg(
        F.min("license_id").alias("found")
    )
    digest_lookup = store(unique_digests).filter(col("digest") != sha2(lit(""), 256))
    if digest_lookup.count() <= _MAX_BROADCAST_DIGESTS:
        digest_lookup = broadcast(digest_lookup)

    hashed = documents.select(
        "doc_id",
        explode(array(let(canonicalize_lines(col("text")), _hash_segments))).alias(
            "parts"
        ),
    )
    segment_digests = hashed.select(
        "doc_id", col("parts")[0].alias("whole"), explode("parts").alias("digest")
    )
    is_full_text = col("digest") == col("whole")
    matches = segment_digests.join(digest_lookup, "digest", "left").filter(
        is_full_text | col("found").isNotNull()
    )
    return matches.groupBy("doc_id", col("whole").alias("digest")).agg(
        F.max(when(is_full_text, col("found"))).alias("license_id"),
        sort_array(collect_set("found")).alias("licenses"),
    )


def _string_array_literal(values: list[str] | tuple[str, ...]) -> Column:
    """Build a string array literal, passing all values to the JVM in a single call."""
    return split(lit("\0".join(values)), "\0")


def _hash_lines(lines: Column) -> Column:
    return sha2(replace(lines, lit("\n")), 256)


def _hash_segments(lines: Column) -> Column:
    """Return the distinct digests of the full text (always first), its paragraphs and its lines."""
    segments = concat(array(lines), split(lines, "\n\n"), split(lines, "\n"))
    return array_distinct(transform(array_distinct(segments), _hash_lines))
