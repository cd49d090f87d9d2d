"""Column builders that repair sales amounts and prices.

Both repairs read the raw row, so they must be evaluated in the same
``select``; a ``withColumn`` chain would let the price repair see the new
amount.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def repaired_amount(amount: str, quantity: str, price: str) -> Column:
    """Quantity times absolute price when the amount is missing, not positive or
    inconsistent; otherwise the amount.  A positive amount with a null quantity or
    price is kept."""
    a, q, p = F.col(amount), F.col(quantity), F.col(price)
    expected = q * F.abs(p)
    return F.when(a.isNull() | (a <= 0) | (a != expected), expected).otherwise(a)


def repaired_price(amount: str, quantity: str, price: str) -> Column:
    """Amount divided by absolute quantity, truncated toward zero, when the price is
    missing or not positive; null when the quantity is 0 or null."""
    p = F.col(price)
    derived = F.expr(f"`{amount}` div nullif(abs(`{quantity}`), 0)")
    return F.when(p.isNull() | (p <= 0), derived).otherwise(p)
