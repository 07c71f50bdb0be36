"""Parsing of the raw text columns of invoice lines."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# The two date layouts found in the shop feed: 'M/d/yyyy H:mm' (CSV exports)
# and 'yyyy-MM-dd HH:mm:ss' (database dumps).
_US_DATE = r"^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{2})$"
_ISO_DATE = r"^(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):(\d{2})$"


def _part(text: Column, pattern: str, idx: int) -> Column:
    return F.regexp_extract(text, pattern, idx).cast("int")


def parse_invoice_date_or_null(text: Column) -> Column:
    """Timestamp without zone from either feed layout; null when neither fits.

    The wall-clock fields are taken from the text and assembled directly, so
    the result never depends on the session time zone.
    """
    us = F.try_make_timestamp_ntz(
        _part(text, _US_DATE, 3), _part(text, _US_DATE, 1), _part(text, _US_DATE, 2),
        _part(text, _US_DATE, 4), _part(text, _US_DATE, 5), F.lit(0))
    iso = F.try_make_timestamp_ntz(
        _part(text, _ISO_DATE, 1), _part(text, _ISO_DATE, 2), _part(text, _ISO_DATE, 3),
        _part(text, _ISO_DATE, 4), _part(text, _ISO_DATE, 5), _part(text, _ISO_DATE, 6))
    return (F.when(text.rlike(_US_DATE), us)
            .when(text.rlike(_ISO_DATE), iso))


def parse_invoice_date(text: Column) -> Column:
    """Timestamp without zone from either feed layout; a non-null text that is
    not a valid date in either layout stops the job instead of silently
    losing the line.  Two cheap pattern checks pick the layout, then one
    parse runs."""
    return (F.when(text.isNull(), F.lit(None).cast("timestamp_ntz"))
            .when(text.rlike(_US_DATE), F.to_timestamp_ntz(text, F.lit("M/d/yyyy H:mm")))
            .when(text.rlike(_ISO_DATE), F.to_timestamp_ntz(text, F.lit("yyyy-MM-dd HH:mm:ss")))
            .otherwise(F.raise_error(F.concat(F.lit("unparseable InvoiceDate: "), text))
                       .cast("timestamp_ntz")))


def parse_customer_id(text: Column) -> Column:
    """Customer number from '123456' or '123456.0' (cast through decimal)."""
    return F.trim(text).try_cast("decimal(38,6)").cast("bigint")


def require_customer_id(text: Column) -> Column:
    """Like ``parse_customer_id``, but a non-null text that is no number stops
    the job instead of silently losing the line."""
    number = parse_customer_id(text)
    return (F.when(text.isNull() | number.isNotNull(), number)
            .otherwise(F.raise_error(F.concat(F.lit("unparseable CustomerID: "), text)).cast("bigint")))


def is_cancellation(invoice_no: Column, prefix: str = "C") -> Column:
    """True for invoice numbers starting with the (case-sensitive) prefix;
    false for a null number, which the cleaning keeps."""
    return F.coalesce(invoice_no.startswith(prefix), F.lit(False))
