"""Decoding and parsing of topic record values."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderhouse.schemas import WIRE_FIELDS, WIRE_SCHEMA

# Follows each text when it is parsed, to see that nothing stands between the two.
_END = "end of record"
_PARSE_OPTIONS = {"mode": "PERMISSIVE", "allowNonNumericNumbers": "true", "allowSingleQuotes": "false"}


def decode_text(value: Column) -> Column:
    """Binary record value as UTF-8 text; invalid bytes become U+FFFD."""
    return F.make_valid_utf8(value.cast("string"))


def parse_wire_record(text: Column) -> Column:
    """Parse an order-line JSON object into a struct of the twelve text fields.

    A JSON string keeps its text; a number keeps its numeric value as text;
    ``NaN`` becomes the non-numeric text ``"NaN"``; null or absent fields are
    NULL and extra fields are ignored.  Anything that is not one JSON object
    gives a NULL struct, so all twelve fields read as NULL.

    The JSON reader stops after the first value and would accept text behind
    it.  So the record is read as the first of two array elements, and counts
    only if the second is the known one.
    """
    return whole_record(read_record(text))


def read_record(text: Column) -> Column:
    """The first step of ``parse_wire_record``, which costs most of its time."""
    both = F.concat(F.lit("["), text, F.lit(f',{{"{WIRE_FIELDS[0]}":"{_END}"}}]'))
    return F.from_json(both, T.ArrayType(WIRE_SCHEMA), _PARSE_OPTIONS)


def whole_record(parsed: Column) -> Column:
    """The record of ``read_record``, NULL if anything else was in its text."""
    alone = (F.size(parsed) == 2) & (parsed[1][WIRE_FIELDS[0]] == _END)
    return F.when(alone, parsed[0])


def json_fields(text: Column) -> Column:
    """The top-level fields of a JSON object as a map of variants, read without a schema.

    Objects inside which a nested object repeats a name can't be read as
    variants and give NULL.
    """
    return F.from_json(text, "map<string,variant>", _PARSE_OPTIONS)


def json_types(fields: Column) -> Column:
    """The names and types of a map of variants, as an array of (field, json_type).

    Store the map in a column of its own first, so that it is parsed only once.
    NaN counts as a number.  Of a repeated name the first value counts.
    """
    kinds = {"STRING": "string", "BOOLEAN": "boolean", "VOID": "null", "OBJECT": "object", "ARRAY": "array"}
    kind_of = F.create_map(*(F.lit(text) for pair in kinds.items() for text in pair))

    def typed(entry: Column) -> Column:
        found = F.substring_index(F.schema_of_variant(entry["value"]), "<", 1)
        return F.struct(entry["key"].alias("field"), F.coalesce(F.element_at(kind_of, found), F.lit("number")).alias("json_type"))

    names = F.map_keys(fields)
    return F.transform(F.filter(F.map_entries(fields), lambda entry, i: F.array_position(names, entry["key"]) == i + 1), typed)


def is_nan_text(text: Column) -> Column:
    """True for a field that was sent as NaN, quoted or bare."""
    return text.isin("NaN", '"NaN"')
