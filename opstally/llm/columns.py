"""Column expressions shared by the corpus operators. None of them runs Python on executors."""

import json
import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    from_json,
    lit,
    make_valid_utf8,
    md5,
    transform,
    translate,
    unhex,
)


def text_or_empty(col_name: str = "text") -> Column:
    """Return the column as valid UTF-8, replacing null with an empty string."""
    return coalesce(make_valid_utf8(col_name), lit(""))


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def document_key() -> Column:
    """Return a 16-byte key that distinguishes documents even if ids are null or duplicated."""
    doc_id = coalesce(col("doc_id").cast("string"), lit(""))
    return unhex(md5(concat_ws(":", doc_id, "text")))


def nested_literal(value: object, data_type: str) -> Column:
    """Build a nested literal from JSON in one call, regardless of the number of elements."""
    return from_json(lit(json.dumps(value)), data_type)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once per row even if it is used in a loop."""
    return transform(array(value), lambda bound: body(bound))[0]
