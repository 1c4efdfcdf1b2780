"""DataFrame operators: shaping, joins, data-quality checks and sketches."""

from martkit.operators.quality import (
    check_not_null,
    check_relationship,
    check_unique,
    count_not_null_failures,
    count_relationship_failures,
    count_unique_failures,
    quality_report,
)
from martkit.operators.sketches import approx_distinct, approx_percentiles, heavy_hitters
from martkit.operators.shaping import (
    anti_join_new,
    bounded_broadcast,
    first_per_key,
    fits_broadcast,
    forward_fill,
    latest_per_key,
    lookup_join,
    unpivot_slots,
)

__all__ = [
    "approx_distinct",
    "approx_percentiles",
    "heavy_hitters",
    "check_not_null",
    "check_relationship",
    "check_unique",
    "count_not_null_failures",
    "count_relationship_failures",
    "count_unique_failures",
    "quality_report",
    "anti_join_new",
    "bounded_broadcast",
    "first_per_key",
    "fits_broadcast",
    "forward_fill",
    "latest_per_key",
    "lookup_join",
    "unpivot_slots",
]
