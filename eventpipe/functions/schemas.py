"""The record shapes carried by the feeds and produced by the jobs.

Every field is nullable: a producer may leave any of them out.
"""

from __future__ import annotations

import json

from pyspark.sql import types as T

S, L, I, D = T.StringType(), T.LongType(), T.IntegerType(), T.DoubleType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


ADDRESS = _struct(("AddressLine", S), ("City", S), ("State", S), ("PinCode", S), ("ContactNumber", S))


def line_item(qty_type: T.DataType = I) -> T.StructType:
    return _struct(("ItemCode", S), ("ItemDescription", S), ("ItemPrice", D), ("ItemQty", qty_type),
                   ("TotalValue", D))


def invoice(qty_type: T.DataType = I) -> T.StructType:
    """The invoice document; ``qty_type`` is bigint when the schema is inferred from files."""
    return _struct(
        ("InvoiceNumber", S), ("CreatedTime", L), ("StoreID", S), ("PosID", S), ("CashierID", S),
        ("CustomerType", S), ("CustomerCardNo", S), ("TotalAmount", D), ("NumberOfItems", I),
        ("PaymentMethod", S), ("CGST", D), ("SGST", D), ("CESS", D), ("DeliveryType", S),
        ("DeliveryAddress", ADDRESS), ("InvoiceLineItems", T.ArrayType(line_item(qty_type))))


INVOICE = invoice()
TRADE = _struct(("CreatedTime", S), ("Type", S), ("Amount", I), ("BrokerCode", S))
SENSOR = _struct(("CreatedTime", S), ("Reading", D))
LOGIN = _struct(("created_time", S), ("login_id", S))
IMPRESSION = _struct(("ImpressionID", S), ("CreatedTime", S), ("Campaigner", S))
CLICK = _struct(("ImpressionID", S), ("CreatedTime", S))

# Columns of one flattened line item, in output order.  The Avro variant adds
# CustomerCardNo after CustomerType.
FLAT_HEADER = ["InvoiceNumber", "CreatedTime", "StoreID", "PosID", "CustomerType", "PaymentMethod",
               "DeliveryType"]
FLAT_ADDRESS = ["City", "State", "PinCode"]
FLAT_ITEM = ["ItemCode", "ItemDescription", "ItemPrice", "ItemQty", "TotalValue"]

FLAT_ITEM_AVRO_FIELDS = [
    ("InvoiceNumber", "string"), ("CreatedTime", "long"), ("StoreID", "string"), ("PosID", "string"),
    ("CustomerType", "string"), ("CustomerCardNo", "string"), ("PaymentMethod", "string"),
    ("DeliveryType", "string"), ("City", "string"), ("State", "string"), ("PinCode", "string"),
    ("ItemCode", "string"), ("ItemDescription", "string"), ("ItemPrice", "double"), ("ItemQty", "int"),
    ("TotalValue", "double"),
]
REWARD_AVRO_FIELDS = [("CustomerCardNo", "string"), ("TotalPurchase", "double"), ("AggregatedRewards", "int")]


def avro_record_schema(name: str, fields: list[tuple[str, str]], namespace: str = "eventpipe") -> str:
    """Avro schema JSON for a flat record whose every field is ``[type, "null"]``."""
    return json.dumps({
        "type": "record", "name": name, "namespace": namespace,
        "fields": [{"name": n, "type": [t, "null"]} for n, t in fields],
    })


FLAT_ITEM_AVRO = avro_record_schema("InvoiceItem", FLAT_ITEM_AVRO_FIELDS)
REWARD_AVRO = avro_record_schema("CustomerReward", REWARD_AVRO_FIELDS)
