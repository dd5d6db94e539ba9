"""Comparison of result rows regardless of order and float noise."""

from __future__ import annotations

import math


def normalize(value):
    """Comparable form of a result value: floats rounded, lists as tuples."""
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, 6)
    if isinstance(value, (list, tuple)):
        return tuple(normalize(v) for v in value)
    return value


def as_bag(rows) -> list:
    """Rows as a sorted list of normalized tuples (order-insensitive comparison)."""
    return sorted((tuple(normalize(v) for v in r) for r in rows), key=repr)
