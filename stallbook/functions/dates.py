"""Date and timestamp expressions that are independent of the session time zone."""

from stallbook.functions.parsing import parse_date

MARKET_TIMEZONE = "Europe/Moscow"


def utc_date(timestamp: str) -> str:
    """Return the UTC date of a timestamp."""
    return f"date_from_unix_date(int(floor(unix_seconds({timestamp}) / 86400)))"


def market_date(timestamp: str) -> str:
    """Return the date of a timestamp in the marketplace time zone."""
    return utc_date(f"from_utc_timestamp({timestamp}, '{MARKET_TIMEZONE}')")


def market_midnight(day: str) -> str:
    """Return the timestamp at which `day` starts in the marketplace time zone."""
    return f"to_utc_timestamp(timestamp_seconds(unix_date({day}) * 86400L), '{MARKET_TIMEZONE}')"


def seconds_between(start: str, end: str) -> str:
    """Return the whole seconds from `start` to `end`, rounded towards negative infinity."""
    return f"unix_seconds(timestamp_micros(unix_micros({end}) - unix_micros({start})))"


def month_start(day: str) -> str:
    """Truncate a date to the first day of its month."""
    return f"trunc({day}, 'month')"


def format_month(day: str) -> str:
    """Format a date as YYYY-MM."""
    return f"left(string({day}), 7)"


def date_range(start: str, end: str) -> str:
    """Return an array of dates from `start` to `end` inclusive, or null if the range is empty."""
    return f"IF({start} <= {end}, sequence({start}, {end}), NULL)"


def folder_name(path: str) -> str:
    """Return the parent folder name, or null if the path has only one segment."""
    return f"IF(contains({path}, '/'), substring_index(substring_index({path}, '/', -2), '/', 1), NULL)"


def folder_date(path: str) -> str:
    """Parse the parent folder name as a date. For several reports, this is the only source of the report date."""
    return parse_date(folder_name(path))
