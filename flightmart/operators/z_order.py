"""A Z-order sort key for clustering rows on multiple numeric columns (Morton, 1966).

Each value is replaced by its quantile rank, so that neither skew nor gaps waste bits, and the
ranks' bits are interleaved. A contiguous key range then covers few values of each column.
"""

from bisect import bisect_left, bisect_right
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from math import inf, nextafter

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, lit

RANK_BITS = 8


@dataclass(frozen=True)
class ZOrder:
    """A Z-order encoder. Its per-column ``quantiles`` affect data layout, never query results."""

    quantiles: Mapping[str, Sequence[float]]

    @classmethod
    def fit(cls, rows: DataFrame, columns: Sequence[str]) -> "ZOrder":
        """Estimate the quantiles from all ``rows``, in one pass."""
        probs = ", ".join(str(step / 2**RANK_BITS) for step in range(1, 2**RANK_BITS))
        quantile_exprs = [
            f"percentile_approx(double({name}), array({probs}))" for name in columns
        ]
        column_quantiles = zip(
            columns, rows.selectExpr(quantile_exprs).first(), strict=True
        )
        return cls({name: bounds or [0.0] for name, bounds in column_quantiles})

    def with_key(self, rows: DataFrame, name: str) -> DataFrame:
        """Add the Z-order key as the column ``name``. Nulls rank lowest."""
        rows = rows.withColumn(name, lit(0).cast("bigint"))
        for column, bounds in self.quantiles.items():
            splits = sorted(
                {-inf, *bounds, *(nextafter(bound, inf) for bound in bounds)}
            )
            bucketizer = Bucketizer(
                splits=[*splits, inf], inputCol="_value", outputCol="_step"
            )
            bits = ", ".join(
                str(self._bits(column, self._rank(column, split))) for split in splits
            )
            rows = rows.withColumn(
                "_value", coalesce(F.col(column).cast("double"), lit(-inf))
            )
            rows = bucketizer.transform(rows)
            rows = rows.withColumn(
                name, F.col(name) + expr(f"array({bits})[int(_step)]")
            )
            rows = rows.drop("_value", "_step")
        return rows

    def cell_shift(self, depth: int) -> int:
        """Return the right shift from a key to its cell, the top ``depth`` bits of each rank."""
        return len(self.quantiles) * (RANK_BITS - depth)

    def cells_holding(self, values: Mapping[str, object], depth: int) -> list[int]:
        """Return the cells that may contain rows matching ``values`` on any subset of columns."""
        filter_cols = [
            column for column in self.quantiles if values.get(column) is not None
        ]
        mask = sum(self._bits(col, 2**RANK_BITS - 1) for col in filter_cols)
        target_bits = sum(
            self._bits(col, self._rank(col, values[col])) for col in filter_cols
        )
        shift = self.cell_shift(depth)
        n_cells = 2 ** (len(self.quantiles) * depth)
        return [
            cell
            for cell in range(n_cells)
            if cell & (mask >> shift) == target_bits >> shift
        ]

    def _rank(self, column: str, value: float) -> int:
        """Return the quantile rank of ``value``, or the midpoint if it spans several quantiles."""
        bounds = self.quantiles[column]
        return (
            bisect_left(bounds, float(value)) + bisect_right(bounds, float(value))
        ) // 2

    def _bits(self, column: str, rank: int) -> int:
        """Spread the bits of ``rank`` into the column's interleaved positions in the key."""
        stride = len(self.quantiles)
        offset = list(reversed(self.quantiles)).index(column)
        return sum(
            (rank >> bit & 1) << (stride * bit + offset) for bit in range(RANK_BITS)
        )
