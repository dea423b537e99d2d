"""GST (goods and services tax) arithmetic as column expressions.

Rates are percentages.  Money results are rounded half away from zero to two
places on decimals, never on doubles, so results do not depend on binary
float error.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tyrebook.functions.values import WIDE_DECIMAL, money

# Flat rate used by the in-progress order screen and invoice documents.
ESTIMATE_RATE = 18


def _wide(c: Column) -> Column:
    return c.cast(WIDE_DECIMAL)


def gst_on_top(amount: Column, rate: int | Column = ESTIMATE_RATE) -> tuple[Column, Column]:
    """(gst, amount with gst) for a rate added on top of ``amount``."""
    a = _wide(F.coalesce(amount, F.lit(0)))
    r = _wide(rate if isinstance(rate, Column) else F.lit(rate))
    return money(a * r / 100), money(a + a * r / 100)


def line_tax(base: Column, rate: Column, gst_type: Column) -> tuple[Column, Column]:
    """(taxable value, tax) of one order line.

    'Exclusive' (exact text) adds tax on top of the base; any other type
    treats the base as tax-inclusive and takes the tax out of it.  Inputs keep
    their stored decimal types so the quotient keeps 16 decimal places.
    """
    b = F.coalesce(base, F.lit(0).cast("decimal(18,2)"))
    g = rate
    exclusive = gst_type == F.lit("Exclusive")
    tax = F.when(exclusive, b * g / 100).otherwise(b * g / (g + 100))
    taxable = F.when(exclusive, b).otherwise(b - tax)
    return taxable, tax


def import_prices(price: Column, rate: Column, inclusive: Column) -> tuple[Column, Column]:
    """(sale price, MRP) of an imported catalogue row.

    Inclusive prices already hold the tax: sale = price / (1 + g/100) and
    MRP = price.  Otherwise sale = price and MRP = price + price*g/100.
    """
    p = _wide(price)
    g = _wide(rate)
    sale = F.when(inclusive, F.try_divide(p, (g / 100 + 1))).otherwise(p)
    mrp = F.when(inclusive, p).otherwise(p + p * g / 100)
    return money(sale), money(mrp)
