"""Job settings: the business rules of cleaning and feature building.

All values can be overridden per call by passing another ``Settings``.
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace
from datetime import date

# Countries whose customers are kept by cleaning.
VALID_COUNTRIES = ("DK", "FI", "NO", "SE")

# Home currency of each valid country, used to fill a missing currency.
COUNTRY_CURRENCY = {"DK": "DKK", "SE": "SEK", "NO": "NOK", "FI": "EUR"}

# Fixed conversion rates to euros.
EUR_RATES = {"EUR": 1.0, "DKK": 0.134, "SEK": 0.094, "NOK": 0.087}

# Marker written in place of a missing currency or category.
MISSING = "NA"

# Text formats accepted for dates and zone-less timestamps (single letters
# accept both padded and unpadded fields).
DATE_FORMAT = "yyyy-M-d"
TIMESTAMP_FORMAT = "yyyy-M-d H:m:s"

# File order of the raw tables: it decides which copy of a key comes first.
CUSTOMER_FILE_ORDER = ("source_file", "line_no")
TRANSACTION_FILE_ORDER = ("ingested_at", "source_file", "line_no")


@dataclass(frozen=True)
class Settings:
    """Parameters of the cleaning and feature jobs."""

    valid_countries: tuple[str, ...] = VALID_COUNTRIES
    country_currency: dict[str, str] = field(default_factory=lambda: dict(COUNTRY_CURRENCY))
    eur_rates: dict[str, float] = field(default_factory=lambda: dict(EUR_RATES))
    infer_missing_currency: bool = True
    # Strict parsing fails a run when any date or timestamp text does not parse.
    strict_parsing: bool = True
    high_value_quantile: float = 0.8
    churn_days: int = 50
    churn_z: float = 2.0
    # Date that recency is measured to; None means the date of the latest transaction.
    reference_date: date | None = None
    # Round halves to even instead of away from zero.
    half_even: bool = False

    def with_(self, **changes) -> Settings:
        return replace(self, **changes)


DEFAULT = Settings()
LENIENT = Settings(strict_parsing=False)
