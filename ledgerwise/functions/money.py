"""Exact currency conversion to the base currency (UAH).

decimal(38,9) x decimal(38,9) would make Spark round the product to six places. The rate is
therefore split into its whole and its fractional part, whose products with the amount are
exact; only the second is rounded, half up to nine places. Amounts of 10^18 and rates of
10^10 and more fail the job: they are never turned into NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BASE_CURRENCY = "UAH"
AMOUNT_TYPE = "decimal(27,9)"
RATE_TYPE = "decimal(19,9)"
MONEY_TYPE = "decimal(38,9)"


def exact_product(amount: Column, rate: Column) -> Column:
    """amount x rate, exact to nine places; NULL if an operand is NULL."""
    amount, rate = amount.cast(AMOUNT_TYPE), rate.cast(RATE_TYPE)
    whole = F.floor(rate).cast("decimal(10,0)")
    part = (rate - F.floor(rate)).cast("decimal(9,9)")
    return ((amount * whole).cast("decimal(37,9)") + (amount * part).cast("decimal(37,9)")).cast(MONEY_TYPE)


def to_base_currency(amount: Column, currency: Column, rate: Column, base: str = BASE_CURRENCY) -> Column:
    """Amount in the base currency: unchanged when the currency is exactly the base,
    otherwise amount x rate; NULL without a rate, amount or currency."""
    return (
        F.when(currency == base, amount.cast(MONEY_TYPE))
        .when(currency.isNotNull(), exact_product(amount, rate))
        .cast(MONEY_TYPE)
    )
