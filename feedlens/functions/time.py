"""Time parsing: epoch seconds and datetime text to UTC timestamps, bad values to null."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Timestamps are kept only for years 1677-2262, the range of nanosecond timestamps used by the
# upstream tools that produce these files; anything outside is treated as unusable.
MIN_YEAR = 1677
MAX_YEAR = 2262
# A guard well outside that range, applied before conversion so that huge values cannot overflow.
_EPOCH_GUARD = 9.3e9

EPOCH_TEXT = r"^[0-9]+(\.[0-9]+)?\z"
WALL_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?\z"
ISO_Z_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z\z"


def _in_range(ts: Column) -> Column:
    return F.when(F.year(ts).between(MIN_YEAR, MAX_YEAR), ts)


def epoch_to_timestamp(col: Column | str) -> Column:
    """Epoch seconds (any numeric type) to a timestamp; null for null, NaN and out-of-range values."""
    c = (F.col(col) if isinstance(col, str) else col).cast("double")
    ok = c.isNotNull() & ~F.isnan(c) & (F.abs(c) < _EPOCH_GUARD)
    return _in_range(F.when(ok, F.timestamp_seconds(c)))


def parse_datetime_text(col: Column | str) -> Column:
    """Datetime text to a timestamp.

    Digits with an optional fraction are epoch seconds (microsecond precision);
    'YYYY-MM-DD HH:MM:SS[.ffffff]' and 'YYYY-MM-DDTHH:MM:SSZ' are UTC wall times; anything else is null.
    """
    c = F.col(col) if isinstance(col, str) else col
    seconds = c.try_cast("decimal(30,6)")
    epoch = F.when(c.rlike(EPOCH_TEXT) & (seconds < _EPOCH_GUARD), F.timestamp_seconds(seconds))
    wall = F.when(c.rlike(WALL_TEXT), F.try_to_timestamp(c, F.lit("yyyy-MM-dd HH:mm:ss[.SSSSSS]")))
    iso = F.when(c.rlike(ISO_Z_TEXT), F.try_to_timestamp(c, F.lit("yyyy-MM-dd'T'HH:mm:ss'Z'")))
    return _in_range(F.coalesce(epoch, wall, iso))


def parse_datetime(df: DataFrame, column: str) -> Column:
    """Parse ``column`` of ``df`` by its type: numbers are epoch seconds, text is parsed, times pass.

    An absent column gives an all-null timestamp column.
    """
    if column not in df.columns:
        return F.lit(None).cast("timestamp")
    dtype = df.schema[column].dataType
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        return F.col(column).cast("timestamp")
    if isinstance(dtype, T.DateType):
        return F.col(column).cast("timestamp")
    if isinstance(dtype, T.NumericType):
        return epoch_to_timestamp(column)
    return parse_datetime_text(F.col(column).cast("string"))
