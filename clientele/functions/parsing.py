"""Zone-free parsing of date and timestamp text.

A zone-less timestamp is parsed once, as the instant it would be at UTC (the
text gets an explicit ``+00:00`` offset, so no session time zone and no
daylight-saving gap can move it), and that instant is turned back into the
wall-clock time it names.  Text that is not a valid date-time gives null.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from clientele.functions.time import from_instant
from clientele.settings import DATE_FORMAT, TIMESTAMP_FORMAT


def parse_date(c: Column, fmt: str = DATE_FORMAT) -> Column:
    """A valid calendar date written ``yyyy-M-d``; null otherwise."""
    return F.try_to_date(c, fmt)


def parse_timestamp_ntz(c: Column, fmt: str = TIMESTAMP_FORMAT) -> Column:
    """A valid zone-less date-time written ``yyyy-M-d H:m:s``; null otherwise."""
    instant = F.try_to_timestamp(F.concat(c, F.lit(" +00:00")), F.lit(fmt + " xxx"))
    return from_instant(instant)


def is_bad_text(raw: Column, parsed: Column) -> Column:
    """True where text was present but did not parse (empty text counts as bad)."""
    return raw.isNotNull() & parsed.isNull()
