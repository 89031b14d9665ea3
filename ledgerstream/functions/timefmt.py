"""Epoch-millisecond time helpers.

Balance records carry their time as ISO-8601 UTC text in the form an
``Instant`` prints: ``yyyy-MM-ddTHH:mm:ss.SSSZ``, with the ``.SSS`` part left
out when the milliseconds are zero. The rendering here builds a
``TIMESTAMP_NTZ`` from the epoch offset, so it does not depend on the
session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def floor_at_zero(ms: Column) -> Column:
    """Times before the epoch count as the epoch."""
    return F.greatest(ms, F.lit(0).cast("bigint"))


def iso_millis(ms: Column) -> Column:
    """Render epoch milliseconds as ISO-8601 UTC text (see module notes)."""
    ntz = F.timestamp_add("MILLISECOND", ms, F.expr(_EPOCH_NTZ))
    seconds = F.date_format(ntz, "yyyy-MM-dd'T'HH:mm:ss")
    frac = F.pmod(ms, F.lit(1000))
    return F.when(ms.isNull(), F.lit(None).cast("string")).when(
        frac == 0, F.concat(seconds, F.lit("Z"))).otherwise(
        F.concat(seconds, F.lit("."), F.lpad(frac.cast("string"), 3, "0"), F.lit("Z")))


def utc_epoch_millis(ts: Column) -> Column:
    """Epoch milliseconds of a TIMESTAMP (instant) column, truncated."""
    return F.unix_millis(ts)


def ntz_epoch_millis(ts_ntz: Column) -> Column:
    """Epoch milliseconds of a TIMESTAMP_NTZ read as UTC, floored."""
    micros = F.timestamp_diff("MICROSECOND", F.expr(_EPOCH_NTZ), ts_ntz)
    return F.floor(micros / F.lit(1000)).cast("bigint")
