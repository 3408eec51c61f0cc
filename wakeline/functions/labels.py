"""Plain-text labels for map features."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

UNKNOWN = "unknown"
# Label time format (UTC).
TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"


def text_or_unknown(c: Column) -> Column:
    return F.coalesce(c.cast("string"), F.lit(UNKNOWN))


def fixed(c: Column, places: int) -> Column:
    """A number with ``places`` decimals, rounded half away from zero; NULL as ``unknown``.

    The stored double decides, not its shortest text: 1.005 is stored as a
    little less and gives 1.00. The exact product with twice the scale (its
    double and the error of that, from the number's two halves) tells on
    which side of a half the number lies.
    """
    x, scale = F.abs(c), float(2 * 10**places)
    high = x * 134217729.0 - (x * 134217729.0 - x)
    product = x * scale
    error = (high * scale - product) + (x - high) * scale
    whole = F.floor(product / 2.0).cast("double")
    up = (product - (whole * 2.0 + 1.0)) + error >= 0
    rounded = (whole + F.when(up, 1.0).otherwise(0.0)) / float(10**places)
    text = F.format_string(f"%.{places}f", F.when(c < 0, -rounded).otherwise(rounded))
    return F.when(c.isNull(), F.lit(UNKNOWN)).otherwise(text)  # a formatted NULL would not be NULL


def vessel_label(name: Column, mmsi: Column) -> Column:
    """``NAME (mmsi)``, with ``unknown`` for a missing name."""
    return F.concat(text_or_unknown(name), F.lit(" ("), mmsi.cast("string"), F.lit(")"))


def time_text(ts: Column) -> Column:
    return F.when(ts.isNull(), F.lit(UNKNOWN)).otherwise(F.date_format(ts, TIME_FORMAT))
