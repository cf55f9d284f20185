"""Convert between support thresholds and counts without floating-point rounding errors."""

from __future__ import annotations

import math
from fractions import Fraction


def support_to_count(min_support: float, total: int) -> int:
    """Return the exact ``ceil(min_support * total)``, at least 1. With floats, 0.07 * 100 would round up to 8."""
    return max(math.ceil(Fraction(str(min_support)) * total), 1)


def count_to_support(min_count: int, num_rows: int) -> float:
    """Return a minimum support that Spark's miners convert back to exactly ``min_count`` for ``num_rows`` rows."""
    return min((min_count - 0.5) / max(num_rows, 1), 1.0)
