"""The reference time ("now") of a report.

A dashboard reports as of the moment it refreshes.  Replaying a stored
snapshot, that moment is the newest record in the snapshot, so a job given
no explicit ``as_of`` takes the latest value of the table's own time
column.  The lookup is one aggregate over one column; the single value it
returns becomes a literal, so later filters fold into Parquet pushdown.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Used when the table is empty and no reference time was given.
EPOCH = dt.datetime(1970, 1, 1)


def latest_time(df: DataFrame, column: str) -> dt.datetime:
    value = df.agg(F.max(column)).first()[0]
    return value if value is not None else EPOCH


def resolve(as_of: dt.datetime | None, df: DataFrame, column: str) -> dt.datetime:
    return as_of if as_of is not None else latest_time(df, column)
