"""Row-level business rules: validity flags, bands and categories."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Gap bands of the velocity score: (upper bound in seconds, score), checked in order.
VELOCITY_BANDS = ((60, 10.0), (300, 5.0), (3600, 2.0))
VELOCITY_ELSE = 0.0

# Sentinel gap for a row with no previous transaction.
NO_PREVIOUS_GAP = 999999

# Amount bands: below 50 small, below 200 medium, anything else large.
AMOUNT_BOUNDS = (50, 200)


def amount_valid(amount: Column) -> Column:
    """1 when amount > 0; NULL, zero and negatives give 0 (NaN counts as valid)."""
    return F.when(amount > 0, F.lit(1)).otherwise(F.lit(0))


def location_valid(lat: Column, lon: Column) -> Column:
    """True when both coordinates are present and inside [-90, 90] x [-180, 180]."""
    return (lat.isNotNull() & lon.isNotNull()
            & lat.between(-90.0, 90.0) & lon.between(-180.0, 180.0))


def amount_category(amount: Column, bounds=AMOUNT_BOUNDS) -> Column:
    small, medium = bounds
    return (F.when(amount < small, F.lit("small"))
            .when(amount < medium, F.lit("medium"))
            .otherwise(F.lit("large")))


def velocity_score(gap: Column, bands=VELOCITY_BANDS, otherwise=VELOCITY_ELSE) -> Column:
    expr = None
    for bound, score in bands:
        expr = (F.when(gap < bound, F.lit(score)) if expr is None
                else expr.when(gap < bound, F.lit(score)))
    return expr.otherwise(F.lit(otherwise))


def gap_or_sentinel(current: Column, previous: Column) -> Column:
    return F.coalesce(current - previous, F.lit(NO_PREVIOUS_GAP).cast("long"))


def normalized_category(category: Column, null_as: str = "uncategorized") -> Column:
    """Category trimmed and lower-cased, NULL replaced by ``null_as``."""
    return F.coalesce(F.lower(F.trim(category)), F.lit(null_as))


def is_real(x: Column) -> Column:
    """Non-NULL and not NaN."""
    return x.isNotNull() & ~F.isnan(x)


def haversine_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column,
                 radius_km: float = 6371.0) -> Column:
    """Great-circle distance on a sphere."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dp = p2 - p1
    dl = F.radians(lon2) - F.radians(lon1)
    a = F.pow(F.sin(dp / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dl / 2), 2)
    return F.lit(2 * radius_km) * F.asin(F.least(F.lit(1.0), F.sqrt(a)))


def safe_ratio(num: Column, den: Column, empty=0.0) -> Column:
    """num / den, ``empty`` when the denominator is zero or NULL."""
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(empty))
