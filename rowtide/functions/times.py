"""Epoch conversions and calendar arithmetic on dates and `timestamp_ntz` values, which are interpreted as UTC."""

from datetime import datetime, timedelta, timezone

EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"

# Bounds of the years 1 to 9999, in days since 1970-01-01. Out-of-range values convert to null.
MIN_EPOCH_DAY = -719_162
MAX_EPOCH_DAY = 2_932_896


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime."""
    return datetime.now(timezone.utc).replace(tzinfo=None)


def as_utc(dt: datetime) -> datetime:
    """Convert `dt` to a timezone-aware UTC datetime. Naive datetimes are assumed to be in UTC."""
    return dt.astimezone(timezone.utc) if dt.tzinfo else dt.replace(tzinfo=timezone.utc)


def epoch_millis(dt: datetime) -> int:
    """Convert `dt` to epoch milliseconds."""
    return (as_utc(dt) - datetime(1970, 1, 1, tzinfo=timezone.utc)) // timedelta(
        milliseconds=1
    )


def _from_epoch(value: str, unit: str, units_per_day: int) -> str:
    in_range = f"{value} >= {MIN_EPOCH_DAY * units_per_day} AND {value} < {(MAX_EPOCH_DAY + 1) * units_per_day}"
    return f"CASE WHEN {in_range} THEN timestampadd({unit}, {value}, {EPOCH}) END"


def from_epoch_millis(millis: str) -> str:
    """Convert epoch milliseconds to a timestamp."""
    return _from_epoch(millis, "MILLISECOND", 86_400_000)


def from_epoch_micros(micros: str) -> str:
    """Convert epoch microseconds to a timestamp."""
    return _from_epoch(micros, "MICROSECOND", 86_400_000_000)


def from_epoch_days(days: str) -> str:
    """Convert epoch days to a date."""
    return f"CASE WHEN {days} >= {MIN_EPOCH_DAY} AND {days} <= {MAX_EPOCH_DAY} THEN date_from_unix_date(int({days})) END"


def seconds_between(start: str, end: str) -> str:
    """Return `end` minus `start` in seconds, with microsecond precision."""
    return f"CAST({end} - {start} AS decimal(20,6))"


def millis_between(start: str, end: str) -> str:
    """Return `end` minus `start` in whole milliseconds, rounded down."""
    return f"bigint(floor({seconds_between(start, end)} * 1000))"


def interval_index(timestamp: str, seconds: int) -> str:
    """Return the index, counted from the epoch, of the tumbling window of `seconds` that contains `timestamp`."""
    return f"bigint(floor({seconds_between(EPOCH, timestamp)} / {seconds}))"


def interval_start(timestamp: str, seconds: int) -> str:
    """Return the start of the tumbling window of `seconds` that contains `timestamp`."""
    return f"timestampadd(SECOND, {interval_index(timestamp, seconds)} * {seconds}, {EPOCH})"


def month_start(timestamp: str) -> str:
    """Truncate a date or timestamp to the first day of its month."""
    return f"trunc(date({timestamp}), 'MONTH')"


def calendar_months(start: str, end: str) -> str:
    """Return the number of calendar months from `start` to `end`, ignoring the day of the month."""
    return f"((year({end}) - year({start})) * 12 + month({end}) - month({start}))"


def age_in_years(birth_date: str, as_of: str) -> str:
    """Return the age on `as_of`, or null before birth. In non-leap years a 29 February birthday falls on 1 March."""
    is_before_birthday = f"month({as_of}) * 100 + day({as_of}) < month({birth_date}) * 100 + day({birth_date})"
    return f"CASE WHEN {as_of} >= {birth_date} THEN year({as_of}) - year({birth_date}) - int({is_before_birthday}) END"
