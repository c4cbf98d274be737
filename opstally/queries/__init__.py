"""Named reports over a directory of input tables.

Each report is a function that takes ``(spark, data_dir)`` and returns a DataFrame; other parameters
have defaults. Reports that run a full job write its output to a new scratch directory.

Where a report can be expressed in SQL, a sibling ``*_sql`` module provides the equivalent DuckDB
query as an independent reference implementation for the tests.
"""

from datetime import date

from opstally.functions.dates import DayRange

# Default as-of business date for the reports.
AS_OF = date(2024, 10, 23)
AS_OF_MONTH = AS_OF.replace(day=1)
LAST_30_DAYS = DayRange.before(AS_OF, 30)
