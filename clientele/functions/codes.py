"""Normalisation of codes and lookups in fixed tables."""

from collections.abc import Mapping
from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

from clientele.settings import MISSING


def fold_country(c: Column) -> Column:
    """Upper-case without trimming, so ' SE' stays invalid."""
    return F.upper(c)


def fold_email(c: Column) -> Column:
    """Lower-case without trimming or validation."""
    return F.lower(c)


def fill_missing_code(c: Column, upper: bool) -> Column:
    """Null or empty becomes the missing marker; other text is case-folded, untrimmed."""
    folded = F.upper(c) if upper else F.lower(c)
    return F.when(c.isNull() | (c == F.lit("")), F.lit(MISSING)).otherwise(folded)


def literal_map(table: Mapping) -> Column:
    return F.create_map(*[F.lit(v) for v in chain.from_iterable(sorted(table.items()))])


def lookup(table: Mapping, key: Column) -> Column:
    """Value of ``key`` in a fixed table; null for null or unknown keys."""
    return F.try_element_at(literal_map(table), key)
