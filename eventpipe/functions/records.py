"""Keyed message records: packing rows into (key, value) and unpacking them again."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventpipe.functions import avro
from eventpipe.functions.decoding import decode_json


def to_records(df: DataFrame, key: str | Column | None, fields: list[str | Column], fmt: str = "json",
               avro_schema: str | None = None) -> DataFrame:
    """``(key, value)`` messages: the key as text and the fields, in order, as JSON or Avro.

    In JSON a null field is left out, so a row of nulls gives ``{}``.
    """
    key_col = (F.col(key) if isinstance(key, str) else key) if key is not None else F.lit(None)
    if fmt == "json":
        return df.select(key_col.cast("string").alias("key"), F.to_json(F.struct(*fields)).alias("value"))
    if fmt == "avro":
        if avro_schema is None:
            raise ValueError("an Avro schema is needed to pack Avro records")
        staged = df.select(key_col.cast("string").alias("_key"), *fields)
        return avro.encode_avro(staged, avro_schema, key="_key")
    raise ValueError(f"unknown record format {fmt!r}; expected json or avro")


def from_records(df: DataFrame, schema: T.StructType | str, fmt: str = "json", key_as: str | None = None,
                 value: str = "value", keep: list[str] | tuple[str, ...] = ()) -> DataFrame:
    """Typed columns decoded from ``value``; ``key_as`` promotes the message key to a text column."""
    keep = list(keep)
    front = [*keep, *([F.col("key").cast("string").alias(key_as)] if key_as else [])]
    names = [*keep, *([key_as] if key_as else [])]
    if fmt == "json":
        text = F.col(value).cast("string")
        return df.select(*front, decode_json(text, schema).alias("_rec")).select(*names, "_rec.*")
    if fmt == "avro":
        staged = df.select(*front, F.col(value).alias("_value"))
        return avro.decode_avro(staged, schema, value="_value", keep=names)
    raise ValueError(f"unknown record format {fmt!r}; expected json or avro")
