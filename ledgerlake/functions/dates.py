"""Calendar expressions used by reports and the date dimension."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def day_start(value) -> Column:
    """Midnight of a date literal as a timestamp without time zone.

    Comparing a raw timestamp column with it keeps the filter pushable into
    the Parquet scan.
    """
    return F.lit(str(value)).cast("timestamp_ntz")


def next_day_start(value) -> Column:
    """Midnight after a date literal: the exclusive end of a whole-day range."""
    return F.date_add(F.lit(str(value)).cast("date"), 1).cast("timestamp_ntz")


def days_between(c: Column | str, first, last) -> Column:
    """Timestamp ``c`` falls on a calendar day in [first, last], both included."""
    return (_col(c) >= day_start(first)) & (_col(c) < next_day_start(last))


def month_key(c: Column | str) -> Column:
    """'yyyy-MM' text of a date or timestamp."""
    return F.date_format(_col(c), "yyyy-MM")


def dashed_date(c: Column | str, sep: str = "-") -> Column:
    """Month, day and year with two-digit month and day: '11-21-2006'."""
    return F.date_format(_col(c), f"MM{sep}dd{sep}yyyy")


def compact_date(c: Column | str) -> Column:
    """Year, month and day without separators: '20061121'."""
    return F.date_format(_col(c), "yyyyMMdd")


def sunday_week_of_year(c: Column | str) -> Column:
    """Week number where week 1 holds 1 January and weeks start on Sunday (1-54).

    This is not ISO ``weekofyear``: 2020-01-05, a Sunday, is week 2 and
    2000-12-31 is week 54.
    """
    d = _col(c)
    first_dow = F.dayofweek(F.trunc(d, "year"))
    return F.floor((F.dayofyear(d) + first_dow - 2) / 7).cast("int") + 1


SQL_FUNCTIONS = {
    "format_date_dashed": "date_format(d, 'MM-dd-yyyy')",
    "format_date_compact": "date_format(d, 'yyyyMMdd')",
    "sunday_week_of_year": "CAST(floor((dayofyear(d) + dayofweek(trunc(d, 'year')) - 2) / 7) AS INT) + 1",
}


def register_sql_functions(spark) -> None:
    """Register the date helpers as session SQL functions of one date argument,
    for use in ``spark.sql`` queries (for example ``format_date_dashed(order_date)``)."""
    for name, body in SQL_FUNCTIONS.items():
        returns = "INT" if name == "sunday_week_of_year" else "STRING"
        spark.sql(
            f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(d DATE) RETURNS {returns} RETURN {body}"
        )
