"""Shared helpers for column expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnLike = Column | str


def as_column(value: ColumnLike) -> Column:
    """Convert a column name to a ``Column``, returning an existing ``Column`` unchanged."""
    return F.col(value) if isinstance(value, str) else value


def prevent_inlining(expr: Column) -> Column:
    """Wrap an expensive expression so that downstream filters reuse its result.

    Catalyst inlines a projected expression into every filter that it pushes below the projection.
    Generator output is not inlined, so the expression is passed through ``explode``.
    """
    return F.explode(F.array(expr))


def safe_divide(dividend: ColumnLike, divisor: ColumnLike) -> Column:
    """Return the unrounded quotient, or null if the divisor is 0."""
    return F.try_divide(
        as_column(dividend).cast("double"), as_column(divisor).cast("double")
    )
