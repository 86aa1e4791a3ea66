"""Column expressions shared by the operators (all JVM-side built-ins)."""

from clientele.functions.money import cents, from_cents, round2, round_to
from clientele.functions.parsing import is_bad_text, parse_date, parse_timestamp_ntz
from clientele.functions.codes import fold_country, fold_email, fill_missing_code, lookup
from clientele.functions.time import day_number, epoch_seconds

__all__ = [
    "cents", "from_cents", "round2", "round_to",
    "is_bad_text", "parse_date", "parse_timestamp_ntz",
    "fold_country", "fold_email", "fill_missing_code", "lookup",
    "day_number", "epoch_seconds",
]
