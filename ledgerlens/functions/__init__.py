"""Column expressions shared by the operators.

All of them are built-in Spark SQL expressions, so they run inside
whole-stage code generation with no Python in the hot path.
"""

from ledgerlens.functions.parsing import parse_customer_id, parse_invoice_date, is_cancellation
from ledgerlens.functions.money import exact_ratio_half_up, line_total, round_money
from ledgerlens.functions.rules import segment_of, cluster_label_of, SEGMENT_NAMES
from ledgerlens.functions.scoring import quintile_bucket

__all__ = [
    "parse_customer_id", "parse_invoice_date", "is_cancellation",
    "line_total", "round_money", "exact_ratio_half_up",
    "segment_of", "cluster_label_of", "SEGMENT_NAMES", "quintile_bucket",
]
