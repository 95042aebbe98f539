"""Date and timestamp helpers for parsing and time zone conversion, with Seoul as the default local zone."""

from __future__ import annotations

from datetime import date, datetime, time, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

SEOUL_OFFSET = timedelta(hours=9)
SEOUL = timezone(SEOUL_OFFSET)
MINUTE = timedelta(minutes=1)
DAY = timedelta(days=1)

_HOUR_MINUTE = r"(?:[01]\d|2[0-3]):[0-5]\d"
_SECOND = r":[0-5]\d(?:\.\d{1,6})?"
_OFFSET = r"(?:Z|[+-]\d\d:[0-5]\d)"
_ISO_DATE = r"(?!0000)\d{4}-\d\d-\d\d"
_STRICT_TIMESTAMP_PATTERN = rf"\A{_ISO_DATE}[T ]{_HOUR_MINUTE}{_SECOND}{_OFFSET}\z"
_LENIENT_TIMESTAMP_PATTERN = rf"\A(?!0000)(\d{{4}})([-/]?)(\d\d)\2(\d\d)(?:[T ]({_HOUR_MINUTE})({_SECOND})?({_OFFSET})?)?\z"


def to_micros(span: timedelta) -> int:
    return span // timedelta(microseconds=1)


def seoul_today() -> date:
    return datetime.now(SEOUL).date()


def to_seoul_date(dt: datetime) -> date:
    """Convert a datetime to its date in Seoul; see `ensure_tz_aware` for naive datetimes."""
    return ensure_tz_aware(dt).astimezone(SEOUL).date()


def seoul_midnight(day: date) -> datetime:
    """Return the start of the given day in Seoul."""
    return datetime.combine(day, time(), SEOUL)


def ensure_tz_aware(dt: datetime) -> datetime:
    """Interpret a naive datetime as UTC rather than system local time."""
    return dt if dt.tzinfo else dt.replace(tzinfo=timezone.utc)


def instant(dt: datetime) -> Column:
    """Create a timestamp literal; see `ensure_tz_aware` for naive datetimes."""
    return F.lit(ensure_tz_aware(dt))


def to_local_time(ts: Column | str, zone: str | None = None) -> Column:
    """Convert a timestamp to wall-clock time in `zone`, which defaults to Seoul."""
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    utc_ntz = F.timestamp_add("MICROSECOND", F.unix_micros(ts), epoch)
    return F.convert_timezone(F.lit("UTC"), F.lit(zone or str(SEOUL)), utc_ntz)


def local_date(ts: Column | str, zone: str | None = None) -> Column:
    """Return the calendar date of a timestamp in `zone`, which defaults to Seoul."""
    if zone:
        return to_local_time(ts, zone).cast("date")
    local_micros = F.unix_micros(ts) + to_micros(SEOUL_OFFSET)
    return F.date_from_unix_date(
        ((local_micros - F.pmod(local_micros, to_micros(DAY))) / to_micros(DAY)).cast(
            "int"
        )
    )


def interval_start(ts: Column | str, width: timedelta) -> Column:
    """Floor `ts` to the start of its interval. Intervals are aligned to midnight in Seoul."""
    epoch_micros = F.unix_micros(ts)
    return F.timestamp_micros(
        epoch_micros - F.pmod(epoch_micros + to_micros(SEOUL_OFFSET), to_micros(width))
    )


def date_spine(as_of: date, days: int) -> Column:
    """Return an array of the last `days` dates up to and including `as_of`, newest first."""
    return F.sequence(F.lit(as_of), F.lit(as_of - timedelta(days=days - 1)))


def parse_date(text: Column) -> Column:
    """Parse a valid date in strict YYYY-MM-DD format; null for any other text."""
    return F.when(text.rlike(rf"\A{_ISO_DATE}\z"), text.try_cast("date"))


def parse_timestamp(text: Column) -> Column:
    """Parse a timestamp in one of the feed's standard formats; null for any other text.

    The date is YYYY-MM-DD, YYYY/MM/DD or YYYYMMDD. It may be followed by 'T' or a space, HH:MM with optional
    seconds and fraction, and 'Z' or an offset. The time defaults to midnight and the offset to UTC.
    """
    # Wrap each optional group in distinct brackets, so a missing group leaves an empty pair to fill with its default.
    with_defaults = F.regexp_replace(
        text, _LENIENT_TIMESTAMP_PATTERN, "$1-$3-$4T($5)[$6]<$7>"
    )
    for placeholder, default in {"()": "00:00", "[]": ":00", "<>": "Z"}.items():
        with_defaults = F.replace(with_defaults, F.lit(placeholder), F.lit(default))
    iso = F.when(text.rlike(_STRICT_TIMESTAMP_PATTERN), text).when(
        text.rlike(_LENIENT_TIMESTAMP_PATTERN), F.translate(with_defaults, "()[]<>", "")
    )
    return iso.try_cast("timestamp")
