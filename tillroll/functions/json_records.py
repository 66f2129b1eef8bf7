"""JSON parsing shared by export files and topic messages.

A record that is not a single JSON object parses to all nulls. A field with a type mismatch becomes
null without affecting other fields. Numbers and booleans in string fields are coerced to strings.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DecimalType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

_CORRUPT_RECORD_COLUMN = "_faulty_record"
_DECIMAL_PATTERN = r"^[+-]?(?:\d+\.?\d*|\.\d+)\z"
_JSON_NUMBER_PATTERN = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?"

PARSER_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
    "allowNonNumericNumbers": "false",
    "allowSingleQuotes": "false",
}


def parser_schema(schema: StructType) -> StructType:
    """Build the schema Spark's JSON parser needs for ``typed_fields`` to produce ``schema``."""
    fields = [
        (
            StructField(field.name, VariantType())
            if isinstance(field.dataType, DecimalType)
            else field
        )
        for field in schema
    ]
    return StructType([*fields, StructField(_CORRUPT_RECORD_COLUMN, StringType())])


def quote_numeric_string_fields(text: Column, schema: StructType) -> Column:
    """Quote numeric literals in the string fields of a JSON record.

    Spark's file reader preserves these literals verbatim, but ``from_json`` would turn 1.50
    into 1.5 and 1e3 into 1000.0.
    """
    string_fields = [field.name for field in schema if field.dataType == StringType()]
    if not string_fields:
        return text
    key_patterns = (
        "".join(rf"(?:\Q{c}\E|\\u(?i:{ord(c):04x}))" for c in name)
        for name in string_fields
    )
    field_pattern = rf'("(?:{"|".join(key_patterns)})"\s*+:\s*+)({_JSON_NUMBER_PATTERN})(?=\s*+[,}}])'
    return F.regexp_replace(text, field_pattern, '$1"$2"')


def is_record(schema: StructType) -> Column:
    """Check whether a row from the file reader came from a non-blank line."""
    # Spark disallows querying only the corrupt record column, so also reference a data field,
    # which is null for blank lines.
    return (
        ~is_blank(F.col(_CORRUPT_RECORD_COLUMN)).eqNullSafe(True)
        | F.col(f"`{schema.names[0]}`").isNotNull()
    )


def is_object() -> Column:
    """Check whether a parsed row came from a single JSON object.

    The parser flags both malformed JSON and type mismatches as corrupt, so the few flagged
    records are reparsed to distinguish the two.
    """
    corrupt_record = F.col(_CORRUPT_RECORD_COLUMN)
    return corrupt_record.isNull() | (
        corrupt_record.rlike(r"^\s*\{") & F.try_parse_json(corrupt_record).isNotNull()
    )


def typed_fields(schema: StructType, is_parseable: Column) -> list[Column]:
    """Project the parser output onto ``schema``, with all nulls where ``is_parseable`` is not true."""
    return [
        F.when(is_parseable, _cast_field(field)).alias(field.name) for field in schema
    ]


def is_blank(text: Column) -> Column:
    """Check whether the text is empty or contains only whitespace."""
    return text.rlike(r"^\s*\z")


def object_fields(text: Column) -> Column:
    """Parse a JSON object's top-level fields into a map of variants; null for any other input."""
    return F.try_variant_get(F.try_parse_json(text), "$", "map<string,variant>")


def json_type(value: Column) -> Column:
    """Return the JSON type of a variant: string, number, boolean, null, array or object."""
    first_char = F.substring(F.to_json(value), 1, 1)
    return (
        F.when(first_char == '"', "string")
        .when(first_char == "{", "object")
        .when(first_char == "[", "array")
        .when(first_char.isin("t", "f"), "boolean")
        .when(first_char != "n", "number")
        .otherwise("null")
    )


def _cast_field(field: StructField) -> Column:
    value = F.col(f"`{field.name}`")
    if not isinstance(field.dataType, DecimalType):
        return value
    # Spark's built-in decimal parser strips commas, which would turn "12,50" into 1250.
    is_number = (json_type(value) == "number") | value.cast("string").rlike(
        _DECIMAL_PATTERN
    )
    return F.when(is_number, value.try_cast(field.dataType))
