"""Small synthetic revenue feeds and calendars for tests."""

from datetime import date, timedelta
from decimal import Decimal

OCTOBER = date(2024, 10, 1)


def make_october_revenue(year, daily_totals, market=1):
    """Build revenue rows from daily totals on consecutive workdays, without reputation revenue."""
    rows, running_total = [], 0
    for day, value in enumerate(daily_totals, start=1):
        amount = None if value is None else Decimal(str(value))
        running_total += amount or 0
        cumulative = None if value is None else running_total
        rows.append(
            (
                market,
                date(year, 10, day),
                year,
                10,
                day,
                31 - day,
                1,
                amount,
                cumulative,
            )
        )
    return rows


def make_weekday_calendar(start_date, end_date):
    rows, workday_num = [], 0
    for day in (
        start_date + timedelta(days) for days in range((end_date - start_date).days + 1)
    ):
        workday_num = (0 if day.day == 1 else workday_num) + (day.weekday() < 5)
        rows.append((day, day.year, day.month, max(workday_num, 1), day.weekday() < 5))
    return rows
