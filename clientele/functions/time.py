"""Zone-free arithmetic on zone-less timestamps."""

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH = "1970-01-01 00:00:00"


def day_number(ts: Column) -> Column:
    """Calendar days since 1970-01-01 of the timestamp's date."""
    return F.datediff(F.to_date(ts), F.lit(EPOCH[:10]).cast("date"))


def epoch_seconds(ts: Column) -> Column:
    """Whole seconds since 1970-01-01 00:00, reading the timestamp as wall-clock time."""
    return F.timestamp_diff("SECOND", F.lit(EPOCH).cast("timestamp_ntz"), ts)


def as_instant(ts: Column) -> Column:
    """The wall-clock time read as a UTC instant (a TIMESTAMP usable as event time).

    No session time zone is involved, so daylight-saving gaps cannot move it.
    """
    return F.timestamp_seconds(epoch_seconds(ts)) + F.make_dt_interval(
        F.lit(0), F.lit(0), F.lit(0), F.second(ts) - F.floor(F.second(ts)))


def from_instant(instant: Column) -> Column:
    """The inverse of ``as_instant``: back to a zone-less wall-clock time."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(instant), F.lit(EPOCH).cast("timestamp_ntz"))
