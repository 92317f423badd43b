"""Exact decimal aggregation of monetary amounts."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from showtally.functions.columns import ColumnLike
from showtally.settings import VCY, VFC

MONEY_TYPE = "decimal(28,2)"


def total(amount: ColumnLike) -> Column:
    """Sum the amounts, returning 0 if there are none."""
    return F.coalesce(F.sum(amount), F.lit(0)).cast(MONEY_TYPE)


def price_in_currency(currency: str) -> Column:
    """Return the gift's price if its currency exactly matches ``currency``, otherwise null."""
    return F.when(F.col("money_type") == currency, F.col("t_price"))


def currency_totals(suffix: str = "received") -> list[Column]:
    """Return one gift value total per currency. The two currencies are never summed together."""
    return [
        total(price_in_currency(currency)).alias(f"{currency}_{suffix}")
        for currency in (VCY, VFC)
    ]
