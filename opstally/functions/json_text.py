"""Strict JSON parsing for string columns.

By default ``from_json`` accepts single quotes, ignores trailing content and coerces numbers to
strings, all of which would let malformed input pass as valid data.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    concat_ws,
    from_json,
    get,
    is_variant_null,
    lit,
    schema_of_variant,
    substring_index,
    transform,
    when,
    xxhash64,
)

_STRICT_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}
_ENVELOPE_SENTINEL = "envelope seal"

# JSON grammar for an array of strings and nulls. Possessive quantifiers let arrays of any length
# match in constant stack space. Unpaired surrogates are not valid characters and are rejected.
_WHITESPACE = r"[ \t\n\r]*+"
_UNICODE_ESCAPE = r"\\u(?![dD][89a-fA-F])\p{XDigit}{4}"
_SURROGATE_PAIR = r"\\u[dD][89abAB]\p{XDigit}{2}\\u[dD][c-fC-F]\p{XDigit}{2}"
_STRING = (
    rf'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|{_UNICODE_ESCAPE}|{_SURROGATE_PAIR})*+"'
)
_ITEM = rf"(?:{_STRING}|null){_WHITESPACE}"
_STRING_LIST = rf"\A{_WHITESPACE}\[{_WHITESPACE}(?:{_ITEM}(?:,{_WHITESPACE}{_ITEM})*+)?\]{_WHITESPACE}\z"


def parse_object(text: Column, fields_ddl: str) -> Column:
    """Parse text into a struct of ``fields_ddl``. Return null unless it is exactly one JSON object.

    A missing key becomes SQL null, while an explicit null in a variant field becomes a variant
    null. A type mismatch also becomes null and sets the additional ``mistyped`` field.
    """
    # Wrap the text in two sentinels derived from its own hash, so it cannot forge them. They parse
    # as its adjacent elements only if there is no truncation, trailing content or early closing.
    text_hash = xxhash64(text).cast("string")
    sentinel = concat(lit(f'{{"{_ENVELOPE_SENTINEL}":"'), text_hash, lit('"}'))
    envelope_json = concat(
        lit('{"found":['), concat_ws(",", sentinel, text, sentinel), lit("]}")
    )

    def parse(*field_ddls: str) -> Column:
        element_ddl = ", ".join([f"`{_ENVELOPE_SENTINEL}` string", *field_ddls])
        schema = f"found array<struct<{element_ddl}>>, corrupt string"
        return from_json(envelope_json, schema, _STRICT_OPTIONS)

    def unwrap(envelope: Column) -> Column:
        first, value, last = (get(envelope["found"], position) for position in range(3))
        sentinels_match = (first[_ENVELOPE_SENTINEL] == text_hash) & (
            last[_ENVELOPE_SENTINEL] == text_hash
        )
        # Reparse only corrupt records, to distinguish type mismatches from syntax errors.
        is_corrupt = envelope["corrupt"].isNotNull()
        is_valid = sentinels_match & (~is_corrupt | parse()["corrupt"].isNull())
        return when(
            is_valid,
            value.dropFields(f"`{_ENVELOPE_SENTINEL}`").withField(
                "mistyped", is_corrupt
            ),
        )

    return transform(array(parse(fields_ddl)), unwrap)[0]


def parse_string_list(text: Column) -> Column:
    """Parse a JSON array of strings and nulls. Return null for any other input."""
    return from_json(when(text.rlike(_STRING_LIST), text), "array<string>")


def is_number(variant: Column) -> Column:
    return substring_index(schema_of_variant(variant), "(", 1).isin(
        "BIGINT", "DECIMAL", "DOUBLE"
    )


def is_missing_or_null(variant: Column) -> Column:
    """Check whether the value is missing or a JSON null."""
    return variant.isNull() | is_variant_null(variant)
