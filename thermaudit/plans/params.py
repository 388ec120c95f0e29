"""Protocol parameters: dates, period bounds and SQL literals."""

from __future__ import annotations

import datetime as _dt
import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_date(value) -> _dt.date:
    """A date from a `date`, a `datetime` or an ISO 'YYYY-MM-DD' string."""
    if isinstance(value, _dt.datetime):
        return value.date()
    if isinstance(value, _dt.date):
        return value
    return _dt.date.fromisoformat(str(value))


def as_moment(value) -> _dt.datetime:
    """A wall-clock moment from a `datetime`, a `date` (its midnight) or an ISO string."""
    if isinstance(value, _dt.datetime):
        return value
    if isinstance(value, _dt.date):
        return _dt.datetime(value.year, value.month, value.day)
    text = str(value)
    return _dt.datetime.fromisoformat(text) if ("T" in text or " " in text) else as_moment(as_date(text))


def moment_literal(value) -> Column:
    """A timestamp_ntz literal (no time zone), so comparisons reach the Parquet scan."""
    return F.lit(as_moment(value).isoformat(sep=" ")).cast("timestamp_ntz")


def day_start(value, days_after: int = 0) -> Column:
    """Midnight of the given day plus `days_after` days, as a timestamp_ntz literal."""
    return moment_literal(as_date(value) + _dt.timedelta(days=days_after))


def register_window(started_at: Column, start, end) -> Column:
    """A protocol register's period: [start 00:00, end + 1 day 00:00], both ends inclusive."""
    return started_at.between(day_start(start), day_start(end, 1))


def summary_window(started_at: Column, start, end) -> Column:
    """A coverage summary's period: [start 00:00, end 00:00], both ends inclusive."""
    return started_at.between(day_start(start), day_start(end))


def sql_literal(value) -> str:
    """A DuckDB / Spark SQL literal for a Python value."""
    if value is None:
        return "NULL"
    if isinstance(value, bool):
        return "TRUE" if value else "FALSE"
    if isinstance(value, (int, float)):
        return repr(value)
    if isinstance(value, _dt.datetime):
        return f"TIMESTAMP '{value.isoformat(sep=' ')}'"
    if isinstance(value, _dt.date):
        return f"DATE '{value.isoformat()}'"
    if isinstance(value, (list, tuple)):
        return "[" + ", ".join(sql_literal(v) for v in value) + "]"
    return "'" + str(value).replace("'", "''") + "'"


def bind_sql(sql: str, **params) -> str:
    """Replaces each `$name` marker of a reference query with the literal of `params[name]`."""

    def repl(m):
        name = m.group(1)
        if name not in params:
            raise KeyError(f"no value for ${name}")
        return sql_literal(params[name])

    return re.sub(r"\$([A-Za-z_][A-Za-z0-9_]*)", repl, sql)
