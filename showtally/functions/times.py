"""Date and time arithmetic on wall-clock timestamps.

Timestamps are ``timestamp_ntz``. ``date_trunc``, ``timestampdiff`` and Python ``datetime`` literals
all depend on the session or system time zone, so they are avoided: these expressions give the same
result in any session.
"""

from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from showtally.functions.columns import ColumnLike, as_column

EPOCH = datetime(1970, 1, 1)
MICROSECOND = timedelta(microseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
WEEK = timedelta(weeks=1)

_GRID_LEVELS = 3
_GRID_FACTOR = 2048


def timestamp_lit(value: date | datetime) -> Column:
    """Return a ``timestamp_ntz`` literal. A date is interpreted as midnight."""
    return F.lit(value.isoformat()).cast("timestamp_ntz")


def interval_lit(duration: timedelta) -> Column:
    """Return a duration as an interval literal."""
    return F.expr(f"INTERVAL {duration // MICROSECOND} MICROSECONDS")


def day_start(day: ColumnLike) -> Column:
    """Return midnight at the start of ``day``."""
    return as_column(day).cast("timestamp_ntz")


def day_end(day: date) -> Column:
    """Return the exclusive end of ``day``, without overflowing on ``date.max``."""
    return timestamp_lit(day) + interval_lit(DAY)


def hour_start(time: ColumnLike) -> Column:
    """Truncate a timestamp to the hour."""
    return day_start(F.to_date(time)) + F.hour(time) * interval_lit(HOUR)


def week_start(time: ColumnLike) -> Column:
    """Truncate a timestamp or date to the Monday of its week."""
    return F.trunc(F.to_date(time), "week")


def month_start(time: ColumnLike) -> Column:
    """Truncate a timestamp or date to the first day of its month."""
    return F.trunc(F.to_date(time), "month")


def seconds_between(start: ColumnLike, end: ColumnLike) -> Column:
    """Return the exact seconds from ``start`` to ``end`` as a microsecond-precision decimal."""
    return (as_column(end) - as_column(start)).cast("decimal(18,6)")


def wall_clock_seconds(time: ColumnLike) -> Column:
    """Return the whole wall-clock seconds since 1970-01-01, with no time zone conversion."""
    return (as_column(time) - timestamp_lit(EPOCH)).cast("long")


def slot(time: ColumnLike, width: timedelta) -> Column:
    """Return the timestamp's bucket index for buckets of ``width``. It is monotonic in time."""
    return F.floor(wall_clock_seconds(time) / width.total_seconds())


def time_buckets_between(
    start: ColumnLike, end: ColumnLike, width: timedelta
) -> Column:
    """Return the indexes of all time buckets from ``start`` through ``end``, inclusive."""
    return F.sequence(slot(start, width), slot(end, width))


def grid_cells_between(start: ColumnLike, end: ColumnLike, width: timedelta) -> Column:
    """Return the IDs of the multi-level grid cells that cover an interval.

    Cells are time buckets of ``width``, or coarser ones for long intervals. This caps the result
    at about ``_GRID_FACTOR`` cells, even for an interval spanning millennia.
    """
    level_bounds = list(zip(_cells(start, width), _cells(end, width)))
    step = F.lit(_GRID_LEVELS)
    candidates = (
        F.when(
            last - first <= _GRID_LEVELS * _GRID_FACTOR, F.sequence(first, last, step)
        )
        for first, last in level_bounds[:-1]
    )
    return F.coalesce(*candidates, F.sequence(*level_bounds[-1], step))


def grid_cells_at(time: ColumnLike, width: timedelta) -> Column:
    """Return the timestamp's cell ID at each grid level.

    Exactly one of them appears in ``grid_cells_between`` for any interval containing the timestamp.
    """
    return F.array(*_cells(time, width))


def _cells(time: ColumnLike, width: timedelta) -> list[Column]:
    return [
        slot(time, width * _GRID_FACTOR**level) * _GRID_LEVELS + level
        for level in range(_GRID_LEVELS)
    ]


def from_epoch(seconds: ColumnLike, zone: str) -> Column:
    """Convert epoch seconds to a wall-clock timestamp in ``zone``, or null if out of range."""
    utc = F.try_add(
        timestamp_lit(EPOCH), F.try_multiply(interval_lit(SECOND), as_column(seconds))
    )
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), utc)


def day_key(day: ColumnLike, zone: str) -> Column:
    """Return the report row key: the epoch seconds of the day's midnight in ``zone``."""
    return wall_clock_seconds(
        F.convert_timezone(F.lit(zone), F.lit("UTC"), day_start(day))
    )


def in_time_range(
    time: ColumnLike, start: date | datetime, end: date | datetime
) -> Column:
    """Return whether the timestamp is in the half-open range ``[start, end)``."""
    return (as_column(time) >= timestamp_lit(start)) & (
        as_column(time) < timestamp_lit(end)
    )
