"""Validation of user-supplied arguments, run before any data is read."""

from __future__ import annotations

import math
from numbers import Integral, Real

# A numeric literal, or the name of a column that holds one value per group.
Setting = int | float | str


def validate_radius(name: str, value: float, minimum: float | None = None) -> None:
    """Validate that ``value`` is a finite number that is positive, or >= ``minimum`` if given."""
    is_number = (
        isinstance(value, Real) and not isinstance(value, bool) and math.isfinite(value)
    )
    if not is_number or (value <= 0 if minimum is None else value < minimum):
        bound = "> 0" if minimum is None else f">= {minimum}"
        raise ValueError(f"{name} must be a finite number {bound}, got {value!r}")


def validate_count(name: str, value: int, minimum: int = 0) -> None:
    """Validate that ``value`` is an integer >= ``minimum``."""
    if not isinstance(value, Integral) or isinstance(value, bool) or value < minimum:
        raise ValueError(f"{name} must be a whole number >= {minimum}, got {value!r}")


def is_column_name(setting: Setting) -> bool:
    """Return whether the setting is a column name rather than a numeric literal."""
    return isinstance(setting, str)
