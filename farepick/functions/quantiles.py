"""Exact order statistics.

Quartiles use the nearest rank, so they are always observed values. The median is the mean of the two middle values.
"""

from __future__ import annotations

from collections.abc import Callable


def nearest_rank_index(count: str, quantile: float) -> str:
    """Return the 0-based index of a nearest-rank quantile among ``count`` sorted values."""
    return f"floor(({count} - 1) * {quantile}D + 0.5D)"


def quartile_exprs(count: str, value_at: Callable[[str], str]) -> dict[str, str]:
    """Build median, q25 and q75 expressions. ``value_at`` maps a 0-based index to SQL for that sorted value."""
    return {
        "median": f"({value_at(f'({count} - 1) div 2')} + {value_at(f'{count} div 2')}) / 2",
        "q25": value_at(nearest_rank_index(count, 0.25)),
        "q75": value_at(nearest_rank_index(count, 0.75)),
    }


def counted_value_at(place: str) -> str:
    """Build an aggregate that selects the value at sorted index ``place`` from a frequency table.

    Each row holds a ``value``, its count ``n`` and the cumulative count of preceding values, ``n_before``.
    """
    return f"max(IF(n > 0 AND n_before <= {place}, value, NULL))"
