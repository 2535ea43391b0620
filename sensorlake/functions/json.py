"""Expressions that turn one delivered JSON line into typed fields.

A line is usable when it holds exactly one JSON object.  Its top-level keys
are matched to declared field names ignoring case; a field whose name matches
no key, or more than one key, is null.  Values are converted strictly: an
integer field takes a JSON integer or a string of an optional minus and
decimal digits within range, a float field takes a JSON number or a string
holding one, and anything else gives null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# A JSON number, as text.
JSON_NUMBER = r"^-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?$"
# An optional minus followed by decimal digits.
DECIMAL_INTEGER = r"^-?[0-9]+$"


def wrapped_objects(body: Column) -> Column:
    """The line parsed inside brackets, as an array of objects with typed values."""
    return F.from_json(F.concat(F.lit("["), body, F.lit("]")), "array<map<string,variant>>", STRICT)


def nested_object(body: Column) -> Column:
    """The line parsed as the value of another object's key.

    Values keep strings unquoted and numbers, objects and arrays as JSON text.
    """
    return F.from_json(F.concat(F.lit('{"o":'), body, F.lit("}")), "o map<string,string>", STRICT)["o"]


def parse_object(body: Column, wrapped: Column | None = None, nested: Column | None = None) -> Column:
    """Top-level keys and values of a one-object line as map<string,string>,
    null when the line is not exactly one JSON object (surrounding blanks
    allowed).  Keys that repeat stay as separate entries.

    No text but a single object is valid both inside brackets, as the only
    entry, and as a value.  `wrapped` and `nested` may pass what those two
    functions gave for the line.
    """
    wrapped = wrapped_objects(body) if wrapped is None else wrapped
    nested = nested_object(body) if nested is None else nested
    trimmed = F.trim(body, F.lit(" \t\r\n"))
    single = trimmed.startswith("{") & trimmed.endswith("}") & (F.size(wrapped) == 1) & F.get(wrapped, F.lit(0)).isNotNull()
    return F.when(single, nested)


def text_values(wrapped: Column) -> Column:
    """For each value of the line's object, in order, whether it is a JSON string."""
    return F.transform(F.map_values(F.get(wrapped, F.lit(0))), lambda v: F.coalesce(F.schema_of_variant(v) == "STRING", F.lit(False)))


def key_matches(obj: Column, name: str) -> Column:
    """Entries of the object whose key equals `name` ignoring case."""
    return F.filter(F.map_entries(obj), lambda e: F.lower(e["key"]) == F.lit(name.lower()))


def field_value(obj: Column, name: str) -> Column:
    """Raw text value of the single key matching `name` ignoring case."""
    m = key_matches(obj, name)
    return F.when(F.size(m) == 1, m.getItem(0)["value"])


def lowered_keys(obj: Column) -> Column:
    """The object's keys in lower case, in order (repeats kept)."""
    return F.transform(F.map_keys(obj), lambda k: F.lower(k))


def folded_fields(obj: Column, keys_lower: Column) -> Column:
    """map<lower-cased key, raw value> holding only the keys that fold to
    a name no other key of the object folds to.  Looking a field up here
    gives the single matching value, or null when no key or several keys
    match it ignoring case."""
    entries = F.zip_with(
        keys_lower, F.map_values(obj), lambda k, v: F.struct(k.alias("key"), v.alias("value"))
    )
    once = F.filter(entries, lambda e: F.size(F.filter(keys_lower, lambda x: x == e["key"])) == 1)
    return F.map_from_entries(once)


def text_fields(is_text: Column, keys_lower: Column) -> Column:
    """The lower-cased keys that hold a JSON string."""
    entries = F.zip_with(keys_lower, is_text, lambda k, t: F.when(t, k))
    return F.filter(entries, lambda k: k.isNotNull())


def folded_value(fields: Column, name: str) -> Column:
    return F.try_element_at(fields, F.lit(name.lower()))


def strict_bigint(text: Column) -> Column:
    return F.when(text.rlike(DECIMAL_INTEGER), text.try_cast(T.LongType()))


def strict_int(text: Column) -> Column:
    return F.when(text.rlike(DECIMAL_INTEGER), text.try_cast(T.IntegerType()))


def strict_number(text: Column, data_type: T.DataType) -> Column:
    return F.when(text.rlike(JSON_NUMBER), text.try_cast(data_type))


def typed_value(text: Column, data_type: T.DataType) -> Column:
    """Convert a raw field text to a declared type, null when it does not fit."""
    if isinstance(data_type, T.LongType):
        return strict_bigint(text)
    if isinstance(data_type, T.IntegerType):
        return strict_int(text)
    if isinstance(data_type, (T.FloatType, T.DoubleType)):
        return strict_number(text, data_type)
    return text.cast(data_type)
