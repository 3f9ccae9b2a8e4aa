"""Strict JSON decoding of stored API documents with Spark's VARIANT type.

``from_json`` is lenient (a number is accepted where text is expected, a missing
field becomes null), so documents are parsed once into a VARIANT and every field
the crawl relies on is type-checked with ``schema_of_variant``. Bodies that are
not JSON, or are cut off, parse to null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")


def json_doc(body: Column | str) -> Column:
    """Parsed document, or null when the text is not valid JSON."""
    c = F.col(body) if isinstance(body, str) else body
    return F.try_parse_json(c)


def json_field(doc: Column, path: str) -> Column:
    """Sub-document at a JSON path (null when absent)."""
    return F.variant_get(doc, path, "variant")


def is_json_type(value: Column, *types: str) -> Column:
    """True when the variant holds a value of one of the given types.

    Types are the names ``schema_of_variant`` reports: STRING, BIGINT,
    BOOLEAN, OBJECT, ARRAY, ... A missing value or JSON null is never true.
    """
    kind = F.regexp_extract(F.schema_of_variant(value), r"^([A-Z]+)", 1)
    return F.coalesce(kind.isin(*types), F.lit(False))


def json_array(doc: Column, path: str) -> Column:
    """The array at a path as array<variant>, null when absent or not an array."""
    return F.try_variant_get(doc, path, "array<variant>")


def json_object(doc: Column) -> Column:
    """The document as map<string, variant>, null unless it is an object."""
    return F.try_variant_get(doc, "$", "map<string,variant>")


def json_smallest_key_list(doc: Column) -> Column:
    """The array under the object's smallest key in byte order.

    Null when the document is not an object, is empty, or that value is not an
    array.
    """
    obj = json_object(doc)
    key = F.array_min(F.map_keys(obj))
    return F.try_variant_get(F.try_element_at(obj, key), "$", "array<variant>")
