"""Time literals that mean the same whatever the machine's or session's time zone."""

from __future__ import annotations

import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F


def wall_time(value: datetime.date | str) -> Column:
    """A ``timestamp_ntz`` literal from a date, a naive datetime or ISO text.

    A naive datetime given to ``lit`` would be read in the machine's zone. Text cast to
    ``timestamp_ntz`` isn't, and folds to a constant that filters push into the scan.
    """
    text = value if isinstance(value, str) else value.isoformat(sep=" ") if isinstance(value, datetime.datetime) else value.isoformat()
    return F.lit(text).cast("timestamp_ntz")
