"""Flattening nested invoice documents into line items."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventpipe.functions.schemas import FLAT_ADDRESS, FLAT_HEADER


def flat_columns(with_card: bool = False) -> list[str]:
    header = list(FLAT_HEADER)
    if with_card:
        header.insert(header.index("CustomerType") + 1, "CustomerCardNo")
    return header


def flatten_invoices(invoices: DataFrame, with_card: bool = False, items: str = "InvoiceLineItems",
                     extra: list[str] | tuple[str, ...] = ()) -> DataFrame:
    """One row per line item: header fields, City/State/PinCode of the address, item fields.

    An invoice whose item array is null or empty gives no row; a missing
    address gives null address fields and keeps the row.  ``extra`` carries
    more input columns in front of the flat ones.
    """
    header = [F.col(c) for c in [*extra, *flat_columns(with_card)]]
    address = [F.col("DeliveryAddress")[c].alias(c) for c in FLAT_ADDRESS]
    return invoices.select(*header, *address, F.inline(F.col(items)))
