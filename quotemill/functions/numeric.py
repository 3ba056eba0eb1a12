"""Numeric SQL expressions for prices and returns."""

from typing import NamedTuple

TRADING_DAYS_PER_YEAR = 252

# A variance at or below this fraction of the squared mean is floating-point noise in a constant series.
_CONSTANT_VARIANCE_RATIO = 1e-28


def pct_change(new: str, old: str) -> str:
    """Compute ``(new - old) / old`` for six-decimal amounts, or null if either is null or ``old`` is zero.

    Amounts are scaled to integer millionths before dividing, so equal ratios produce identical doubles
    and ties are preserved. Adding zero normalizes negative zero to positive zero.
    """
    return f"(try_divide({_to_millionths(new)} - {_to_millionths(old)}, {_to_millionths(old)}) + 0D)"


def _to_millionths(amount: str) -> str:
    return f"rint(double({amount}) * 1e6)"


def annual_return(daily_mean: str) -> str:
    """Annualize a mean daily return without compounding."""
    return f"({daily_mean} * {TRADING_DAYS_PER_YEAR})"


def annualize_volatility(daily_variance: str) -> str:
    """Convert a daily variance to an annualized standard deviation."""
    return f"sqrt(({daily_variance}) * {TRADING_DAYS_PER_YEAR})"


def round_half_even(value: str, places: int) -> str:
    """Round a double half-to-even to ``places`` decimals, avoiding the built-in's per-row decimal allocation."""
    return f"(rint(({value}) * 1e{places}) / 1e{places} + 0D)"


def clamp(value: str, low: float, high: float) -> str:
    """Clamp a non-null value to the range ``[low, high]``."""
    return f"least(greatest({value}, {low}D), {high}D)"


class LinearFit(NamedTuple):
    """Least-squares fit of y on x. All fields are null if x is constant; correlation is also null if y is."""

    intercept: str
    slope: str
    correlation: str


def linear_fit_from_moments(
    mean_x: str, mean_y: str, var_x: str, var_y: str, covariance: str
) -> LinearFit:
    """Build a least-squares fit from the means, variances and covariance."""
    x_varies = f"{var_x} > pow({mean_x}, 2) * {_CONSTANT_VARIANCE_RATIO}"
    y_varies = f"{var_y} > pow({mean_y}, 2) * {_CONSTANT_VARIANCE_RATIO}"
    slope = f"IF({x_varies}, try_divide({covariance}, {var_x}), NULL)"
    correlation = clamp(f"try_divide({covariance}, sqrt({var_x} * {var_y}))", -1, 1)
    return LinearFit(
        f"({mean_y} - {slope} * {mean_x})",
        slope,
        f"IF({x_varies} AND {y_varies}, {correlation}, NULL)",
    )


def linear_fit(x: str, y: str) -> LinearFit:
    """Build aggregate expressions for a per-group least-squares fit. ``x`` and ``y`` must be non-null."""
    return linear_fit_from_moments(
        f"avg({x})",
        f"avg({y})",
        f"var_pop({x})",
        f"var_pop({y})",
        f"covar_pop({x}, {y})",
    )
