"""Parsing of the JSON ``payload`` column of billing transactions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, concat, isnull, lit, raise_error, when

from opstally.functions.json_text import is_missing_or_null, is_number, parse_object

AMOUNT_FIELDS = ["day_sum", "reputation_sum"]
FIELDS = ["orgs", *AMOUNT_FIELDS, "premium_days", "reputation_days"]

# Error code for a valid number that overflows its target type.
OUT_OF_RANGE = "out_of_range"

_AMOUNT_SCHEMA = "day_sum variant, reputation_sum variant"
_PAYLOAD_SCHEMA = f"count variant, {_AMOUNT_SCHEMA}, features struct<premium variant, reputation variant>"


def with_amounts(transactions: DataFrame) -> DataFrame:
    """Add both amount columns, rounded to cents. Anything but a JSON number defaults to zero.

    An amount of 10^24 or more fails the job, since skipping it would produce incorrect totals.
    """

    def parse_amount(value: Column) -> Column:
        error_message = concat(lit("a payment is out of range: "), value.cast("string"))
        amount = coalesce(value.try_cast("decimal(26,2)"), raise_error(error_message))
        return when(is_number(value), amount).otherwise(0)

    parsed_df = transactions.withColumn(
        "_json", parse_object(col("payload"), _AMOUNT_SCHEMA)
    )
    return parsed_df.withColumns(
        {key: parse_amount(col("_json")[key]) for key in AMOUNT_FIELDS}
    ).drop("_json")


def with_fields(transactions: DataFrame) -> DataFrame:
    """Add the five numeric deal fields as variants, or a ``problem`` code for an invalid payload.

    A missing ``count`` defaults to one organization. A null ``count``, like any other missing or
    null numeric field, defaults to zero.
    """
    payload = col("_json")
    features = payload["features"]
    parsed_df = transactions.withColumn(
        "_json", parse_object(col("payload"), _PAYLOAD_SCHEMA)
    ).withColumns(
        {
            "orgs": coalesce(payload["count"], lit(1).cast("variant")),
            "day_sum": payload["day_sum"],
            "reputation_sum": payload["reputation_sum"],
            "premium_days": features["premium"],
            "reputation_days": features["reputation"],
        }
    )
    error_code = (
        when(payload.isNull(), "not_json")
        .when(features.isNull(), "no_features")
        .when(payload["mistyped"], "bad_field")
    )
    for field in FIELDS:
        error_code = error_code.when(
            ~is_missing_or_null(col(field)) & ~is_number(col(field)), "bad_field"
        )

    def normalize_field(field: str) -> Column:
        value = when(is_missing_or_null(col(field)), lit(0).cast("variant")).otherwise(
            col(field)
        )
        return when(isnull("problem"), value)

    return (
        parsed_df.withColumn("problem", error_code)
        .withColumns({field: normalize_field(field) for field in FIELDS})
        .drop("_json")
    )


def with_typed_fields(transactions: DataFrame) -> DataFrame:
    """Apply :func:`with_fields`, casting ``orgs`` to bigint and the other fields to double.

    If ``orgs`` overflows, ``problem`` is set to ``OUT_OF_RANGE``.
    """
    field_types = dict.fromkeys(FIELDS, "double") | {"orgs": "bigint"}
    overflow_code = when(col("orgs").try_cast("bigint").isNull(), OUT_OF_RANGE)
    validated_df = with_fields(transactions).withColumn(
        "problem", coalesce("problem", overflow_code)
    )
    return validated_df.withColumns(
        {
            field: when(isnull("problem"), col(field).cast(dtype))
            for field, dtype in field_types.items()
        }
    )
