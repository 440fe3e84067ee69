"""Extract entries from an XML list of names.

Spark's built-in XML functions cannot do this exactly: `from_xml` misses nested entries, and `xpath` drops
empty ones and fails the task on a malformed document.
"""

from xml.etree import ElementTree

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import ArrayType, StringType

from tremorlake.session import register_module_by_value

register_module_by_value(__name__)


def extract_xml_entries(document: Column, tag: Column) -> Column:
    """Extract the leading text of each non-namespaced `tag` element below the root, in document order.

    An element with no leading text produces a null entry. Returns null for a malformed document.
    """
    # Marked nondeterministic so that a filter on the result does not parse each document a second time.
    return arrow_udf(_entries_of_batch, ArrayType(StringType())).asNondeterministic()(
        document, tag
    )


def _entries_of_batch(documents: pa.Array, tags: pa.Array) -> pa.Array:
    return pa.array(
        map(_parse_entries, documents.to_pylist(), tags.to_pylist()),
        pa.list_(pa.string()),
    )


def _parse_entries(document: str | None, tag: str) -> list[str | None] | None:
    if document is None:
        return None
    try:
        root = ElementTree.fromstring(document)
    except ElementTree.ParseError:
        return None
    return [element.text for element in root.iter(tag) if element is not root]
