"""Time column helpers: ISO-8601 UTC text, UTC days and load stamps."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO-8601 date-time in UTC: date, 'T', time with optional fraction, 'Z'
# (\z, not $, which would also match before a final line break).
ISO_UTC_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?Z\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_utc_instant(col: Column | str, what: str = "cart date") -> Column:
    """Read ISO-8601 text ending in ``Z`` as a UTC instant (``timestamp``).

    Any other text fails the job, whatever the session's ANSI setting.
    The trailing ``Z`` fixes the zone, so the session time zone plays no part.
    """
    c = _col(col)
    parsed = F.try_to_timestamp(c)
    ok = c.rlike(ISO_UTC_PATTERN) & parsed.isNotNull()
    return F.when(c.isNull(), F.lit(None).cast("timestamp")).when(ok, parsed).otherwise(
        F.raise_error(F.concat(F.lit(f"invalid {what}: "), c)).cast("timestamp")
    )


def utc_day(col: Column | str) -> Column:
    """UTC calendar day of an instant, independent of the session time zone."""
    seconds = F.unix_micros(_col(col))
    return F.date_from_unix_date(F.floor(seconds / F.lit(86_400_000_000)).cast("int"))


def load_stamp(loaded_at: dt.datetime | str | None = None) -> Column:
    """One fixed wall-clock load time (``timestamp_ntz``) for a whole run.

    A lazy ``current_timestamp()`` would change with every action, so the
    value is fixed on the client: the given time, or now when none is given.
    """
    if loaded_at is None:
        loaded_at = dt.datetime.now()
    if isinstance(loaded_at, dt.datetime):
        loaded_at = loaded_at.replace(tzinfo=None).isoformat(sep=" ")
    return F.lit(str(loaded_at)).cast("timestamp_ntz")
