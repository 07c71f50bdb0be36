"""Exact money arithmetic.

Amounts stay decimal end to end: a line total is quantity times the
unrounded four-decimal price, rounded half up to cents; sums of decimals are
exact.  Doubles appear only in statistics and model features.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F


def line_total(quantity: Column, unit_price: Column) -> Column:
    """Quantity x unit price, rounded half up to cents, as decimal(18,2)."""
    return F.round(quantity.cast("decimal(10,0)") * unit_price, 2).cast("decimal(18,2)")


def round_money(amount: Column, scale: int = 2, precision: int = 18) -> Column:
    """Round half up to ``scale`` places as decimal(precision, scale)."""
    return F.round(amount, scale).cast(f"decimal({precision},{scale})")


def exact_ratio_half_up(num_sql: str, den_sql: str, scale: int = 2, mult: int = 1,
                        precision: int = 18):
    """round_half_up(mult x num / den, scale) computed exactly.

    Uses exact integral division of decimals, so a quotient such as
    x.xx4999999... never rounds up the way a double (or a decimal already
    rounded at six places) can.  ``num_sql`` / ``den_sql`` are SQL expressions
    (column names or aggregates); null when den is 0 or null.
    """
    factor = mult * 10 ** scale
    n = f"CAST(({num_sql}) AS DECIMAL(38,6))"
    d = f"CAST(({den_sql}) AS DECIMAL(38,6))"
    q = (f"CASE WHEN {d} = 0 THEN NULL "
         f"WHEN {n} >= 0 THEN (2 * {factor} * {n} + {d}) div (2 * {d}) "
         f"ELSE -((2 * {factor} * (-{n}) + {d}) div (2 * {d})) END")
    return F.expr(f"CAST(CAST(({q}) AS DECIMAL(38,0)) / {10 ** scale} AS DECIMAL({precision},{scale}))")
