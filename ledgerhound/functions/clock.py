"""Column expressions for HHMMSS integer times and day numbers."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerhound.functions.numbers import parse_integer
from ledgerhound.rules import DEFAULT_RULES, LedgerRules

SECONDS_PER_DAY = 86_400
# H:MM:SS or HH:MM:SS, with optional leading and trailing spaces.
COLON_TIME_PATTERN = r"\A *+[0-9]{1,2}:[0-9]{2}:[0-9]{2} *+\z"


def hour_of_day(time: Column) -> Column:
    """Extract the hour, rounded down, without validating its range."""
    return F.floor(time / 10_000)


def is_night(time: Column, rules: LedgerRules = DEFAULT_RULES) -> Column:
    """Check whether the time is at night, including all of the first and last night hours."""
    return (time >= rules.first_night_hour * 10_000) | (
        time < (rules.last_night_hour + 1) * 10_000
    )


def is_weekend(day: Column, rules: LedgerRules = DEFAULT_RULES) -> Column:
    """Check whether the day number falls on a weekend. Negative days follow the same weekly cycle."""
    return F.pmod(day, F.lit(7)) >= rules.first_weekend_day


def is_valid_time(time: Column) -> Column:
    """Check whether the value is a valid HHMMSS time."""
    return time.between(0, 235_959) & (time % 10_000 < 6_000) & (time % 100 < 60)


def seconds_since_midnight(time: Column) -> Column:
    """Convert a valid HHMMSS time to seconds since midnight."""
    return hour_of_day(time) * 3_600 + F.floor(time % 10_000 / 100) * 60 + time % 100


def parse_hhmmss(column: str) -> Column:
    """Parse a numeric or colon-separated string as an HHMMSS integer; return null for other formats."""
    text = F.col(column)
    colon_time = F.when(
        text.rlike(COLON_TIME_PATTERN), F.translate(text, ": ", "").try_cast("long")
    )
    return F.coalesce(parse_integer(column), colon_time)
