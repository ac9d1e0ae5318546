"""Presence tests, event status and exact decimal rounding."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

ACTIVE = "active"
ENDED = "ended"
UNKNOWN = "unknown"


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_present(c: Column | str) -> Column:
    """A text value counts as present when it is not NULL and not ''.

    No trimming: ' ' is present.  Never NULL itself, so it can feed
    ``count_if`` and boolean columns directly.
    """
    c = col_of(c)
    return F.coalesce(c != F.lit(""), F.lit(False))


def event_status(end_date: Column | str, as_of: dt.datetime) -> Column:
    """'active' when the event ends after ``as_of``, 'unknown' without an end
    date, otherwise 'ended' (an end exactly at ``as_of`` has ended)."""
    end_date = col_of(end_date)
    return (
        F.when(end_date.isNull(), F.lit(UNKNOWN))
        .when(end_date > ts_lit(as_of), F.lit(ACTIVE))
        .otherwise(F.lit(ENDED))
    )


# The helpers below take column *names* of an aggregated frame and use SQL's
# ``div``, which divides decimals exactly and truncates.  Rounding half away
# from zero is then exact: no double or scale-limited decimal step sits in
# between, so results equal a textbook decimal computation.


def pct_rounded(part: str, whole: str, places: int = 2) -> Column:
    """100 * part / whole for non-negative counts, rounded half away from
    zero to ``places`` digits, as a double; NULL when ``whole`` is 0 or NULL."""
    scale = 10**places
    return F.expr(
        f"CASE WHEN `{whole}` > 0 THEN "
        f"CAST((CAST(`{part}` AS DECIMAL(38,0)) * {200 * scale} + `{whole}`) "
        f"div (2 * CAST(`{whole}` AS DECIMAL(38,0))) AS DOUBLE) / {scale} END"
    )


def mean_rounded(total: str, count: str, places: int = 2) -> Column:
    """total / count rounded half away from zero to ``places`` digits from the
    exact decimal sum, as a double; NULL when count is 0 or NULL."""
    scale = 10**places
    q = (
        f"((abs(`{total}`) * {2 * scale} + CAST(`{count}` AS DECIMAL(38,0))) "
        f"div (2 * CAST(`{count}` AS DECIMAL(38,0))))"
    )
    return F.expr(
        f"CASE WHEN `{count}` > 0 THEN "
        f"CAST(CASE WHEN `{total}` < 0 THEN -{q} ELSE {q} END AS DOUBLE) / {scale} END"
    )


def decimal_rounded(value: Column | str, places: int = 2) -> Column:
    """Round an exact decimal half away from zero and return a double."""
    return F.round(col_of(value), places).cast("double")


def mean_double(total: Column | str, count: Column | str) -> Column:
    """Unrounded mean: the double nearest the exact sum, divided by count."""
    total, count = col_of(total), col_of(count)
    return F.when(count > 0, total.cast("double") / count.cast("double"))


def ts_lit(value: dt.datetime) -> Column:
    """A ``TIMESTAMP_NTZ`` literal for a naive UTC datetime.

    Built from text so that no Python or session time zone shifts it.
    """
    return F.expr(f"TIMESTAMP_NTZ '{value.isoformat(sep=' ')}'")


def since(column: Column | str, as_of: dt.datetime, lookback: dt.timedelta) -> Column:
    """``column >= as_of - lookback``: a lookback window with no upper bound,
    so rows stamped after ``as_of`` count too.  A literal bound, so it folds
    into Parquet filter pushdown."""
    return col_of(column) >= ts_lit(as_of - lookback)
