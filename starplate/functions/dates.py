"""Date arithmetic that is independent of the session time zone."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import expr

_MICROS_PER_DAY = 86_400_000_000


def utc_date(timestamp: str) -> Column:
    """Return the UTC date of a timestamp."""
    micros = f"unix_micros({timestamp})"
    return expr(
        f"date_from_unix_date(int(({micros} - pmod({micros}, {_MICROS_PER_DAY})) DIV {_MICROS_PER_DAY}))"
    )


def is_before(timestamp: str, cutoff: datetime) -> Column:
    """Check whether a timestamp is before ``cutoff``, which must be timezone-aware."""
    if cutoff.tzinfo is None:
        raise ValueError(f"{cutoff} has no time zone")
    return expr(f"{timestamp} < TIMESTAMP '{cutoff.isoformat()}'")


def quarter_number(date_col: str) -> Column:
    """Return the number of calendar quarters since year 0, so consecutive quarters differ by one."""
    return expr(f"year({date_col}) * 4 + quarter({date_col}) - 1")


def quarter_end(quarter_col: str) -> Column:
    """Return the last day of the quarter identified by a ``quarter_number``."""
    return expr(
        f"last_day(make_date(int(floor({quarter_col} / 4)), pmod({quarter_col}, 4) * 3 + 3, 1))"
    )
