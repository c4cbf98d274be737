"""Number formatting for reports and notifications. Null input produces a null label."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    concat,
    format_string,
    lit,
    nullif,
    when,
)

from opstally.functions.numbers import round_half_even


def format_signed(value: Column) -> Column:
    """Format the integer part with a sign: '+ 40' or '- 3'. Zero counts as behind: '- 0'."""
    magnitude = F.abs(value)
    return concat(
        when(value >= 1, "+ ").when(value < 1, "- "),
        format_string("%.0f", magnitude - magnitude % 1),
    )


def format_millions(value: Column) -> Column:
    """Format a value in millions with one decimal place, such as '12.3'."""
    return when(
        value.isNotNull(), format_string("%.1f", round_half_even(value / 1e6, 1))
    )


def format_percent(part: Column, total: Column) -> Column:
    """Format the exact ratio of two counts as a percentage like '4.76%', rounded half to even."""
    scaled = part.cast("decimal(28,0)") * 10_000
    divisor = nullif(total, lit(0))
    quotient = call_function("div", scaled, divisor)
    midpoint_diff = scaled % divisor * 2 - divisor
    round_up = (midpoint_diff > 0) | ((midpoint_diff == 0) & (quotient % 2 == 1))
    percent = (quotient + round_up.cast("int")).cast("decimal(20,0)") / 100
    return concat(percent.cast("decimal(20,2)").cast("string"), lit("%"))


def format_days(days: Column) -> Column:
    """Format a day count, such as '1 day' or '3 days'."""
    return concat(days.cast("string"), when(days == 1, " day").otherwise(" days"))
