"""Copies of feeds without personal data."""

from __future__ import annotations

import hmac
import json
import math
import secrets
from collections.abc import Iterator
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventpipe.functions import schemas
from eventpipe.functions.decoding import decode_json
from eventpipe.sources.tables import FEED_COLUMNS, read_feed

#: Fields of the delivery address that lead to a person.
PERSONAL = ("AddressLine", "ContactNumber")
BEYOND_FLOAT = 10 ** 309


def _number(text: str) -> float | int:
    """A number with a fraction or exponent.  Too great ones stay so, as JSON has no infinity."""
    value = float(text)
    return value if math.isfinite(value) else BEYOND_FLOAT if value > 0 else -BEYOND_FLOAT


def _declared(value: Any, kind: T.DataType) -> Any:
    """``value`` without fields that ``kind`` doesn't declare, at any depth; values of other types stay as they are."""
    if isinstance(value, list):
        return [_declared(item, kind.elementType if isinstance(kind, T.ArrayType) else kind) for item in value]
    if isinstance(value, dict):
        own = kind.elementType if isinstance(kind, T.ArrayType) else kind
        known = {f.name: f.dataType for f in own.fields} if isinstance(own, T.StructType) else {}
        return {name: _declared(item, known[name]) for name, item in value.items() if name in known}
    return value


def pseudonymised_invoices(feed: DataFrame, secret: str) -> DataFrame:
    """Invoice records with tokens in place of card numbers, and without contact data and undeclared fields.

    A token is a keyed hash of the card's text (HMAC-SHA-256), so equal cards have equal tokens, also in other copies made with the
    same ``secret``, and trying all numbers needs the secret.  It is only sent to the tasks, never into the query plan or
    a file.  Records whose payload isn't one JSON object are left out; all other columns and values stay.
    """
    if not secret:
        raise ValueError("an empty secret protects nothing")
    key = secret.encode()
    card = T.StructType([T.StructField("CustomerCardNo", T.StringType())])
    rows = feed.select(*FEED_COLUMNS, decode_json(F.col("payload"), card).alias("doc")).where(F.col("doc").isNotNull())

    def without_persons(payload: str, card_no: str | None) -> str:
        doc = _declared(json.loads(payload, parse_float=_number, strict=False), schemas.INVOICE)
        if card_no is not None:
            doc["CustomerCardNo"] = hmac.digest(key, card_no.encode(), "sha256").hex()
        if "DeliveryAddress" in doc:
            address = doc["DeliveryAddress"]
            doc["DeliveryAddress"] = {k: v for k, v in address.items() if k not in PERSONAL} if isinstance(address, dict) else None
        return json.dumps(doc, separators=(",", ":"))

    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = map(without_persons, batch["payload"].to_pylist(), batch["card"].to_pylist())
            yield pa.RecordBatch.from_arrays(
                [pa.array(texts, pa.string()) if c == "payload" else batch[c] for c in FEED_COLUMNS], names=list(FEED_COLUMNS))

    return rows.select(*FEED_COLUMNS, F.col("doc.CustomerCardNo").alias("card")).mapInArrow(
        rewrite, feed.select(*FEED_COLUMNS).schema)


def invoice_feed_pseudonymised(spark: SparkSession, base: str, secret: str | None = None) -> DataFrame:
    """The invoice feed for analysts, without customers' personal data; all other invoice jobs run on it.

    Without a ``secret`` a new one is drawn and forgotten, so the tokens can't be linked to those of any other copy.
    """
    return pseudonymised_invoices(read_feed(spark, base, "invoice_feed"), secret or secrets.token_hex(32))
