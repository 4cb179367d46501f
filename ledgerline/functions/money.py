"""Money expressions.

Amounts are doubles, as in the source data.  The tax multiplier is applied
to each line before any sum, and nothing is rounded: a null price or quantity
gives a null amount (skipped by sums), NaN stays NaN, refunds are negative.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerline import DEFAULT_GST_RATE

# Prices carry at most two decimals and the tax multiplier two more, so an
# exact amount never has more than four decimals.  Ranks compare totals rounded
# to four places, so that the order of a sum's parts doesn't decide them.
MONEY_SCALE = 4


def taxed_amount(
    unit_price: Column | str = "unit_price",
    quantity: Column | str = "quantity",
    rate: float = DEFAULT_GST_RATE,
) -> Column:
    """unit_price x quantity x rate for one line, as an unrounded double.

    The price is taken as a double first, so integer prices from a caller's
    own tables cannot overflow 64-bit arithmetic (an error under ANSI mode).
    """
    price = F.col(unit_price) if isinstance(unit_price, str) else unit_price
    qty = F.col(quantity) if isinstance(quantity, str) else quantity
    return (price.cast("double") * qty) * F.lit(float(rate))


def total_units(quantity: Column | str = "quantity") -> Column:
    """Sum of whole quantities, nulls skipped; null when the total does not fit 64 bits.

    Added up as decimals, so one absurd quantity never stops a report.
    """
    col = F.col(quantity) if isinstance(quantity, str) else quantity
    return F.sum(col.cast("decimal(19,0)")).try_cast("long")
