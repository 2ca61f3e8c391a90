"""Typed access into JSON documents held as VARIANT values.

The registry's documents are loosely typed: any field may be absent, JSON
null or of an unexpected type. These helpers return SQL NULL for all three,
so a study with an odd field never fails a whole load.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A struct cast of an object succeeds whatever its keys; any other value gives null.
_END_OF_TEXT = "end of text"
_OBJECT_PROBE = "struct<__object_probe__:variant>"


def parse(text: Column | str) -> Column:
    """JSON text -> VARIANT; invalid text gives NULL (repeated keys: the last wins)."""
    return F.try_parse_json(text)


def parse_with_end(text: Column | str) -> Column:
    """The text read as the first element of an array that must go on with a mark right after it."""
    column = F.col(text) if isinstance(text, str) else text
    return F.try_parse_json(F.concat(F.lit("["), column, F.lit(f',"{_END_OF_TEXT}"]')))


def whole_value(marked: Column) -> Column:
    """The value of a text read by :func:`parse_with_end`, or NULL when anything follows it."""
    return F.when(F.try_variant_get(marked, "$[1]", "string") == _END_OF_TEXT, at(marked, "$[0]"))


def ends_after_value(text: Column | str) -> Column:
    """Whether nothing follows the JSON value at the start of the text; :func:`parse` does not look there."""
    return F.coalesce(F.try_variant_get(parse_with_end(text), "$[1]", "string") == _END_OF_TEXT, F.lit(False))


def at(value: Column | str, path: str) -> Column:
    """The value at a JSON path such as ``$.a.b``, or NULL when any step is missing."""
    return F.try_variant_get(value, path, "variant")


def is_object(value: Column) -> Column:
    return F.try_variant_get(value, "$", _OBJECT_PROBE).isNotNull()


def as_object(value: Column) -> Column:
    """The value when it is a JSON object, else NULL."""
    return F.when(is_object(value), value)


def as_string(value: Column) -> Column:
    """The value when it is a JSON string (numbers and booleans are not cast)."""
    return F.when(F.schema_of_variant(value) == "STRING", F.try_variant_get(value, "$", "string"))


def as_boolean(value: Column) -> Column:
    return F.when(F.schema_of_variant(value) == "BOOLEAN", F.try_variant_get(value, "$", "boolean"))


def as_integer(value: Column) -> Column:
    """The value when it is a JSON integer that fits a BIGINT."""
    return F.when(F.schema_of_variant(value) == "BIGINT", F.try_variant_get(value, "$", "bigint"))


def as_array(value: Column) -> Column:
    """The value as ``array<variant>`` when it is a JSON array, else NULL."""
    return F.try_variant_get(value, "$", "array<variant>")


def length(collection: Column | str) -> Column:
    """Element count of an array or map; NULL for NULL (never the legacy -1)."""
    col = F.col(collection) if isinstance(collection, str) else collection
    return F.when(col.isNotNull(), F.size(col))


def string_at(value: Column | str, path: str) -> Column:
    return as_string(at(value, path))


def array_at(value: Column | str, path: str) -> Column:
    return F.try_variant_get(value, path, "array<variant>")


def count_at(value: Column | str, path: str) -> Column:
    """Element count of the array at path; 0 when absent, null or not an array."""
    return F.coalesce(length(array_at(value, path)), F.lit(0)).cast("int")


def strings_of(array: Column) -> Column:
    """The string elements of an ``array<variant>``, in order, repeats kept."""
    return F.filter(F.transform(array, as_string), lambda s: s.isNotNull())


def first_of(array: Column) -> Column:
    """First element of an array, NULL when the array is empty or NULL."""
    return F.get(array, 0)


def to_text(value: Column) -> Column:
    """Compact JSON text of a VARIANT: keys sorted, non-ASCII text kept."""
    return F.to_json(value)


def object_or_empty(value: Column) -> Column:
    """The object itself, ``{}`` when absent or JSON null, NULL for any other kind of value."""
    missing = value.isNull() | F.is_variant_null(value)
    return F.when(missing, F.parse_json(F.lit("{}"))).otherwise(as_object(value))


def kind(value: Column) -> Column:
    """JSON kind: object, array, string, integer, float, boolean or null.

    A number written with a fraction or exponent, such as ``1.0``, is a float.
    It is held as a decimal; only integers too long for a BIGINT are as well.
    """
    scalar = F.schema_of_variant(value)
    return (
        F.when(value.isNull(), F.lit(None).cast("string"))
        .when(F.is_variant_null(value), "null")
        .when(is_object(value), "object")
        .when(as_array(value).isNotNull(), "array")
        .when(scalar == "STRING", "string")
        .when(scalar == "BOOLEAN", "boolean")
        .when(scalar.isin("BIGINT", "INT", "SMALLINT", "TINYINT"), "integer")
        .when(scalar.rlike(r"^DECIMAL\((19|[2-9]\d),0\)$"), "integer")
        .otherwise("float")
    )


def size_of(value: Column) -> Column:
    """Key count of an object, element count of an array, else NULL."""
    return F.coalesce(
        length(F.try_variant_get(value, "$", "map<string,variant>")),
        length(as_array(value)),
    ).cast("bigint")


def content_hash(value: Column) -> Column:
    """Digest of a document as a JSON value: key order and white space do not matter."""
    return F.sha2(F.to_json(value), 256)
