"""Money measures with nine decimal places kept exactly.

Multiplying a bigint by decimal(38,9) would round to six places, so the
operands are narrowed first: quantities to 10 digits and prices to 18
integer digits, which gives an exact decimal(38,9) product.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(38,9)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def line_amount(quantity: Column | str, price: Column | str) -> Column:
    """quantity × price; NULL when either is NULL."""
    return (
        _col(quantity).cast("decimal(10,0)") * _col(price).cast("decimal(27,9)")
    ).cast(MONEY)


def allocate_evenly(total: Column | str, count: Column | str) -> Column:
    """Order total split evenly over its lines, rounded half away from zero
    to nine decimals; NULL when the count is zero or either side is NULL."""
    return F.try_divide(_col(total).cast(MONEY), _col(count).cast("decimal(10,0)")).cast(MONEY)
