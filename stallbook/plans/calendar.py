"""The calendar dimension."""

from datetime import date

from pyspark.sql import DataFrame

from stallbook.functions.dates import date_range, month_start, utc_date
from stallbook.functions.sql import exprs, literal

FIRST_DAY = date(2025, 1, 1)
DAYS_AHEAD = 60


def build_calendar(
    loads: DataFrame, first_day: date = FIRST_DAY, days_ahead: int = DAYS_AHEAD
) -> DataFrame:
    """Build one row per day from `first_day` through `days_ahead` days after the latest load, to cover forecasts."""
    last_day = f"date_add({utc_date('max(_loaded_at)')}, {days_ahead})"
    dates = loads.select(exprs(days=date_range(literal(first_day), last_day)))
    return with_calendar_attributes(
        dates.selectExpr("explode(days) AS date_day"), "date_day"
    )


def with_calendar_attributes(df: DataFrame, day: str) -> DataFrame:
    """Add the ISO week, month, quarter and year attributes of a date column."""
    return df.select(
        exprs(
            "*",
            day_of_week=f"weekday({day}) + 1",
            day_name=f"dayname({day})",
            is_weekend=f"weekday({day}) >= 5",
            iso_week_start_date=f"trunc({day}, 'week')",
            iso_week_number=f"weekofyear({day})",
            iso_year=f"extract(YEAROFWEEK FROM {day})",
            month_start_date=month_start(day),
            month_number=f"month({day})",
            month_name=f"monthname({day})",
            is_month_end=f"{day} = last_day({day})",
            quarter_start_date=f"trunc({day}, 'quarter')",
            quarter_number=f"quarter({day})",
            year_number=f"year({day})",
        )
    )
