"""Timestamp parsing and whole-day differences.

Order dates are wall-clock times without a zone, so they are typed ``timestamp_ntz``;
the session time zone changes no value.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted timestamp text: a date, optionally followed by a space or 'T', the time and
# optional fractional seconds. Spark's own cast is wider (it takes '2018', '2018-1-1' or a
# trailing zone), so the text is checked against this pattern before the cast. It ends in \z
# because $ would also match before a final line break.
TIMESTAMP_PATTERN = r"^\d{4}-\d{2}-\d{2}([ T]\d{2}:\d{2}:\d{2}(\.\d+)?)?\z"


def parse_timestamp_lenient(c: Column) -> Column:
    """Text in an accepted form as ``timestamp_ntz``; any other text, and NULL, give NULL."""
    well_formed = c.rlike(TIMESTAMP_PATTERN)
    return F.when(well_formed, c.try_cast("timestamp_ntz"))


def parse_timestamp_strict(c: Column, column_name: str = "value") -> Column:
    """Text in an accepted form as ``timestamp_ntz``; NULL stays NULL; other text fails the job.

    The failure is an in-plan ``raise_error``, so the check runs on the executors and does
    not depend on the session's ANSI setting.
    """
    parsed = parse_timestamp_lenient(c)
    return F.when(
        c.isNotNull() & parsed.isNull(),
        F.raise_error(
            F.concat(F.lit(f"unparseable timestamp in {column_name}: "), c)
        ).cast("timestamp_ntz"),
    ).otherwise(parsed)


def _micros_of_day(ts: Column) -> Column:
    seconds = F.hour(ts) * 3600 + F.minute(ts) * 60
    return seconds.cast("long") * 1_000_000 + (
        F.date_part(F.lit("SECOND"), ts) * 1_000_000
    ).cast("long")


def whole_days(start: Column, end: Column) -> Column:
    """Whole days from ``start`` to ``end``, rounded towards minus infinity, as ``int``.

    23:00 to 01:00 the next day gives 0 and minus one hour gives -1, unlike ``datediff``
    (calendar days) or ``timestampdiff(DAY, ...)`` (rounds towards zero). The difference is
    taken on the wall clock of ``timestamp_ntz`` values: calendar days between the dates,
    less one when the end's time of day is earlier than the start's. Unlike a microsecond
    ``timestampdiff``, which converts through the session time zone, this gives the same
    answer in every session time zone, across daylight-saving changes too.
    """
    days = F.datediff(F.to_date(end), F.to_date(start))
    earlier_time = _micros_of_day(end) < _micros_of_day(start)
    return (days - F.when(earlier_time, F.lit(1)).otherwise(F.lit(0))).cast("int")


def is_timestamp_name(column_name: str) -> bool:
    """The naming rule of the orders type map: 'timestamp' or 'date' in the name."""
    return "timestamp" in column_name or "date" in column_name


def timestamp_type_map(columns: Iterable[str]) -> dict[str, str]:
    """Map each column name to ``timestamp_ntz`` or ``string`` by :func:`is_timestamp_name`."""
    return {
        name: "timestamp_ntz" if is_timestamp_name(name) else "string" for name in columns
    }
