"""Zone-less timestamp arithmetic.

Listing times are wall-clock values without a zone. Spark functions such as
``date_trunc`` or ``unix_micros`` pass a zone-less value through the session
time zone, which moves wall-clock times that fall into a daylight-saving gap.
These helpers stay in plain microsecond arithmetic on the wall clock.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_EPOCH = "1970-01-01 00:00:00"


def micros_since_epoch(ts: Column) -> Column:
    """Microseconds from 1970-01-01 00:00 on the wall clock."""
    return F.timestamp_diff("MICROSECOND", F.lit(_EPOCH).cast("timestamp_ntz"), ts.cast("timestamp_ntz"))


def truncate_to_second(ts: Column) -> Column:
    """Drop the fraction of a second (toward the earlier second)."""
    micros = micros_since_epoch(ts)
    return F.timestamp_add("MICROSECOND", -F.pmod(micros, F.lit(1_000_000)), ts.cast("timestamp_ntz"))
