"""Rolling means, variances and covariances per ticker.

Spark recomputes a sliding frame from scratch for each row, so a 60-row frame costs 60 updates per row.
This module computes only a 5-row sliding frame, then merges four of those into the 20-row moments and three
of these into the 60-row moments, using the formula of Chan, Golub and LeVeque (1979). Unlike differencing
running sums, this avoids catastrophic cancellation, so an outlier has no effect once it leaves the frame.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement

from pyspark.sql import DataFrame

_WINDOW_SPEC = "PARTITION BY ticker ORDER BY date"
_MAX_SLIDING_FRAME_ROWS = 6
_MERGE_WIDTHS = (3, 4, 5, 2, 7)


@dataclass(frozen=True)
class WindowMoments:
    """SQL expressions for the moments that ``with_rolling_moments`` adds for one frame length."""

    length: int

    @property
    def count(self) -> str:
        return f"n_{self.length}"

    def mean(self, column: str) -> str:
        return f"mean_{column}_{self.length}"

    def covariance(self, x: str, y: str) -> str:
        """Return the sample covariance expression, which is null with fewer than two observations."""
        return (
            f"try_divide(products_{x}_{y}_{self.length}, greatest({self.count} - 1, 0))"
        )

    def variance(self, column: str) -> str:
        return self.covariance(column, column)


def with_rolling_moments(
    df: DataFrame, columns: Sequence[str], lengths: Sequence[int]
) -> DataFrame:
    """Add per-ticker rolling moments of ``columns`` over trailing frames that include the current row.

    Rows with nulls count toward the frame length but not the moments. The columns must be null on the same rows.
    """
    parts_by_length: dict[int, int] = {}
    for length in lengths:
        while length not in parts_by_length:
            widths = (
                width
                for width in _MERGE_WIDTHS
                if length % width == 0 and length > _MAX_SLIDING_FRAME_ROWS
            )
            parts_by_length[length] = next(widths, 1)
            length //= parts_by_length[length]
    for length, num_parts in sorted(parts_by_length.items()):
        df = (
            _with_sliding_moments(df, columns, length)
            if num_parts == 1
            else _merge_moments(df, columns, length, num_parts)
        )
    return df


def _with_sliding_moments(
    df: DataFrame, columns: Sequence[str], length: int
) -> DataFrame:
    over_clause = f"OVER ({_WINDOW_SPEC} ROWS {length - 1} PRECEDING)"
    count_expr = f"count({columns[0]}) {over_clause}"
    return df.selectExpr(
        "*",
        f"{count_expr} AS n_{length}",
        *(f"coalesce(avg({c}) {over_clause}, 0) AS mean_{c}_{length}" for c in columns),
        *(
            f"coalesce(covar_pop({a}, {b}) {over_clause}, 0) * {count_expr} AS products_{a}_{b}_{length}"
            for a, b in combinations_with_replacement(columns, 2)
        ),
    )


def _merge_moments(
    df: DataFrame, columns: Sequence[str], length: int, num_parts: int
) -> DataFrame:
    """Combine the moments of ``num_parts`` adjacent shorter frames."""
    part_length = length // num_parts
    pairs = list(combinations_with_replacement(columns, 2))
    moments = [
        "n",
        *(f"mean_{c}" for c in columns),
        *(f"products_{a}_{b}" for a, b in pairs),
    ]
    lag_exprs = {
        f"{moment}_part{part}": f"lag({moment}_{part_length}, {part * part_length}, 0) OVER ({_WINDOW_SPEC})"
        for moment in moments
        for part in range(1, num_parts)
    }

    def sum_parts(template: str) -> str:
        """Build SQL that sums ``template`` over all parts, replacing ``#`` with each part's column suffix."""
        suffixes = [
            f"_{part_length}",
            *(f"_part{part}" for part in range(1, num_parts)),
        ]
        return " + ".join(template.replace("#", suffix) for suffix in suffixes)

    def merge_means(c: str) -> str:
        return f"({sum_parts(f'n# * mean_{c}#')}) / greatest({sum_parts('n#')}, 1) AS mean_{c}_{length}"

    def merge_comoments(a: str, b: str) -> str:
        correction_term = (
            f"n# * (mean_{a}# - mean_{a}_{length}) * (mean_{b}# - mean_{b}_{length})"
        )
        return f"{sum_parts(f'products_{a}_{b}# + {correction_term}')} AS products_{a}_{b}_{length}"

    return (
        df.selectExpr("*", *(f"{expr} AS {name}" for name, expr in lag_exprs.items()))
        .selectExpr("*", f"{sum_parts('n#')} AS n_{length}", *map(merge_means, columns))
        .selectExpr("*", *(merge_comoments(a, b) for a, b in pairs))
        .drop(*lag_exprs)
    )
