"""Date and local timestamp helpers, all independent of the session time zone."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_format,
    expr,
    lit,
    pmod,
    regexp_replace,
    when,
)

# Date and time display formats used by the remote service.
_ISO_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = r"[0-9]{2}:[0-9]{2}:[0-9]{2}"
_DAY_FIRST_DATE_PATTERN = r"([0-9]{2})/([0-9]{2})/([0-9]{4})"


def local_time_literal(moment: datetime) -> Column:
    """Return a ``timestamp_ntz`` literal. Passing the datetime directly to ``F.lit`` would attach a time zone."""
    return lit(moment.isoformat()).cast("timestamp_ntz")


def parse_timestamp(text: Column) -> Column:
    """Parse a timestamp in strict ``yyyy-MM-dd HH:mm:ss`` format, returning null for invalid input."""
    return when(
        text.rlike(rf"\A{_ISO_DATE_PATTERN} {_TIME_PATTERN}\z"),
        text.try_cast("timestamp_ntz"),
    )


def parse_date(text: Column) -> Column:
    """Parse a date in strict ``yyyy-MM-dd`` or ``dd/MM/yyyy`` format, returning null for invalid input."""
    iso = regexp_replace(text, rf"\A{_DAY_FIRST_DATE_PATTERN}\z", "$3-$2-$1")
    return when(iso.rlike(rf"\A{_ISO_DATE_PATTERN}\z"), iso.try_cast("date"))


def year_month(moment: Column) -> Column:
    """Format a date or local timestamp as ``yyyy-MM``."""
    return date_format(moment.cast("date"), "yyyy-MM")


def date_stamp(prefix: str, date_col: Column) -> Column:
    """Append a date to a prefix, e.g. ``base_colacao_2020-07-31``."""
    return concat(lit(f"{prefix}_"), date_col.cast("string"))


def to_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds."""
    return duration // timedelta(microseconds=1)


def interval_literal(duration: timedelta) -> Column:
    """Return an interval literal that can be added to a local timestamp."""
    return expr(f"INTERVAL {to_micros(duration)} MICROSECONDS")


def epoch_micros(moment: Column) -> Column:
    """Convert a local timestamp to wall-clock microseconds since 1970-01-01."""
    elapsed = moment - local_time_literal(datetime(1970, 1, 1))
    # Casting an interval truncates it to whole seconds, so scale and cast the fractional part separately.
    seconds = elapsed.cast("long")
    fraction = elapsed - seconds * interval_literal(timedelta(seconds=1))
    return seconds * 1_000_000 + (fraction * 1_000_000).cast("long")


def period_of(moment: Column, duration: timedelta) -> Column:
    """Return the start of the tumbling window containing a local timestamp, in epoch microseconds."""
    micros = epoch_micros(moment)
    return micros - pmod(micros, lit(to_micros(duration)))
