"""Calendar dimension generated from a set of years."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.dates import sunday_week_of_year

DATE_DIMENSION_COLUMNS = [
    "date",
    "calendar_day",
    "calendar_month",
    "calendar_quarter",
    "calendar_year",
    "day_name_long",
    "day_name_short",
    "day_number_of_week",
    "day_number_of_year",
    "fiscal_week",
    "fiscal_period",
    "fiscal_quarter",
    "fiscal_year",
    "fiscal_year_period",
]


def date_dimension(years: DataFrame, year_col: str = "year") -> DataFrame:
    """Every day of each distinct year, with calendar and fiscal attributes.

    The fiscal calendar equals the calendar one; fiscal weeks start on Sunday
    with week 1 holding 1 January.  Day of week runs from Sunday (1) to
    Saturday (7).  Each year expands to at most 366 rows.
    """
    y = F.col(year_col).cast("int")
    days = (
        years.select(y.alias("_y"))
        .filter(F.col("_y").isNotNull())
        .distinct()
        .select(
            F.explode(
                F.sequence(
                    F.make_date("_y", F.lit(1), F.lit(1)),
                    F.make_date("_y", F.lit(12), F.lit(31)),
                    F.expr("INTERVAL 1 DAY"),
                )
            ).alias("date")
        )
    )
    d = F.col("date")
    return days.select(
        "date",
        F.dayofmonth(d).alias("calendar_day"),
        F.month(d).alias("calendar_month"),
        F.quarter(d).alias("calendar_quarter"),
        F.year(d).alias("calendar_year"),
        F.date_format(d, "EEEE").alias("day_name_long"),
        F.date_format(d, "EEE").alias("day_name_short"),
        F.dayofweek(d).alias("day_number_of_week"),
        F.dayofyear(d).alias("day_number_of_year"),
        sunday_week_of_year(d).alias("fiscal_week"),
        F.month(d).alias("fiscal_period"),
        F.quarter(d).alias("fiscal_quarter"),
        F.year(d).alias("fiscal_year"),
        (F.year(d) * 100 + F.month(d)).alias("fiscal_year_period"),
    )
