"""Free-form timestamp parsing: month names, 12-hour times, weekdays and compact UTC offsets."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Capture groups: hour, minute, second, AM/PM, zone. A bare hour matches only when followed by AM or PM.
_TIME_PATTERN = (
    r"(?:\A|\s|(?<=\d)T)(\d\d?)(?=:|\s?[AP]\.?M\b)(?::(\d\d)(?::(\d\d(?:\.\d{1,6})?)\d*)?)?"
    r"(?:\s?([AP])\.?M\b\.?)?\s?(Z\b|UTC\b|GMT\b|KST\b|[+-]\d\d(?::?\d\d)?\b)?(?=\s|\z)"
)

# Regex replacements, applied in order, that add colons to compact times and drop a redundant zone name after an offset.
_TIME_REWRITES = (
    (r"(?U)[\s,]+", " "),
    (r"\A(\d{8})[T ]?(\d\d)(\d\d)(\d\d)(?!\d)", "$1 $2:$3:$4"),
    (r"\A(\d{8})[T ]?(\d\d)(\d\d)(?!\d)", "$1 $2:$3"),
    (r"(?<=\d)T(\d\d)(?![\d:]|\s?[AP])", "T$1:00"),
    (r"(?<=[+-]\d\d:?\d\d) ?\([A-Z]{3,5}\)", ""),
)
_WEEKDAY_PATTERN = r"(?:MON|TUES?|WED(?:NES)?|THU(?:RS)?|FRI|SAT(?:UR)?|SUN)(?:DAY)?"
_FILLER_PATTERN = rf"\b(?:{_WEEKDAY_PATTERN}|AT|OF|ON)\b|(?<=\d)(?:ST|ND|RD|TH)\b"

_MONTH_PATTERNS = (
    "JAN|JANUARY",
    "FEB|FEBRUARY",
    "MAR|MARCH",
    "APR|APRIL",
    "MAY",
    "JUN|JUNE",
    "JUL|JULY",
    "AUG|AUGUST",
    "SEP|SEPT|SEPTEMBER",
    "OCT|OCTOBER",
    "NOV|NOVEMBER",
    "DEC|DECEMBER",
)

# Regex replacements, applied in order, that normalise a date to year-month-day. Ambiguous dates are parsed
# month-first: 03/04/2025 is in March, but 13/04/2025 is in April. Two-digit years map to 1975-2074; the
# range is fixed to keep replays deterministic.
_DATE_REWRITES = (
    (r"(?<=\d)(?=[A-Z])|(?<=[A-Z])(?=\d)", " "),
    (r"\A(\d{4})(\d\d)(\d\d)\z", "$1-$2-$3"),
    (r"\A(\d{4}) (\w+) (\d\d?)\z", "$1-$2-$3"),
    (r"\A([A-Z]+|0?\d|1[0-2]) (\d\d?) (\d\d|\d{4})\z", "$3-$1-$2"),
    (r"\A(\d\d?) (\w+) (\d\d|\d{4})\z", "$3-$2-$1"),
    (r"\A(?:7[5-9]|[89]\d)-", "19$0"),
    (r"\A\d\d-", "20$0"),
    *[
        (f"-(?:{pattern})-", f"-{month}-")
        for month, pattern in enumerate(_MONTH_PATTERNS, 1)
    ],
)


def parse_free_form_time(text: Column) -> Column:
    """Parse a free-form timestamp, returning null if it is invalid.

    The day, month and year are all required, because defaulting to the current date would make replays
    non-deterministic. The time defaults to midnight and the time zone to UTC.
    """
    normalised = F.upper(text)
    for pattern, replacement in _TIME_REWRITES:
        normalised = F.regexp_replace(normalised, pattern, replacement)
    # Use a higher-order function so the normalised text is evaluated once and excluded from whole-stage codegen.
    return F.get(F.transform(F.array(normalised), _parse_timestamp), 0)


def _parse_timestamp(words: Column) -> Column:
    hour, minute, second, am_pm, zone = (
        F.regexp_extract(words, _TIME_PATTERN, group) for group in range(1, 6)
    )
    parsed_hour = F.coalesce(hour.try_cast("int"), F.lit(0))
    pm_offset = (am_pm == "P").cast("int") * 12
    hour_of_day = F.when(am_pm == "", parsed_hour).when(
        parsed_hour <= 12, parsed_hour % 12 + pm_offset
    )
    iso = F.concat(
        _normalise_date(F.regexp_replace(words, _TIME_PATTERN, " ")),
        F.lit("T"),
        hour_of_day.cast("string"),
        F.lit(":"),
        F.lpad(minute, 2, "0"),
        F.lit(":"),
        F.when(second == "", "00").otherwise(second),
        F.when(zone == "KST", "+09:00").when(zone.rlike("^[+-]"), zone).otherwise("Z"),
    )
    return F.when(
        F.regexp_count(words, F.lit(_TIME_PATTERN)) <= 1, iso.try_cast("timestamp")
    )


def _normalise_date(words: Column) -> Column:
    text = F.trim(
        F.regexp_replace(F.regexp_replace(words, _FILLER_PATTERN, ""), r"[\s/.-]+", " ")
    )
    for pattern, replacement in _DATE_REWRITES:
        text = F.regexp_replace(text, pattern, replacement)
    return F.regexp_substr(text, F.lit(r"\A(?!0000)\d{4}-\d\d?-\d\d?\z"))
