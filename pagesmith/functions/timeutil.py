"""Time expressions that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_DAY_MICROS = 86_400_000_000
_MINUTE_MICROS = 60_000_000


def utc_text_time(text: Column) -> Column:
    """Read naive ISO text as a UTC instant; a trailing ``Z`` is ignored. Bad text gives null."""
    stripped = F.regexp_replace(F.trim(text), "[Zz]$", "")
    return F.concat(stripped, F.lit("Z")).try_cast("timestamp")


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of an instant."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / _DAY_MICROS).cast("int"))


def utc_minute(ts: Column) -> Column:
    """An instant truncated to its UTC minute."""
    micros = F.unix_micros(ts)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(_MINUTE_MICROS)))


def iso_date(text: Column) -> Column:
    """A date only when the text is a valid ``YYYY-MM-DD`` date, else null."""
    return F.when(
        text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), text.try_cast("date")
    )
