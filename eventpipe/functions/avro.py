"""Headerless Avro records, one per message, for flat schemas of nullable fields.

Every field is a union ``[T, "null"]`` with T one of string, long, int or
double, the shapes the invoice and reward messages use.  Spark's own
``to_avro`` / ``from_avro`` are used when the Avro module is on the
classpath; otherwise the same bytes are produced and read by ``mapInArrow``, with
numpy over the columns of a whole batch, so no Python code runs for single rows.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_SPARK_TYPES = {"string": T.StringType(), "long": T.LongType(), "int": T.IntegerType(),
                "double": T.DoubleType()}
_ARROW_TYPES = {"string": pa.string(), "long": pa.int64(), "int": pa.int32(), "double": pa.float64()}
_INT_RANGE = {"int": (-(2 ** 31), 2 ** 31 - 1), "long": (-(2 ** 63), 2 ** 63 - 1)}


class AvroDecodeError(ValueError):
    """A message is not one complete record of the expected schema."""


def schema_fields(avro_schema: str) -> list[tuple[str, str]]:
    """(name, type) of each field of a flat record whose fields are ``[T, "null"]`` unions."""
    doc = json.loads(avro_schema)
    fields = []
    for f in doc["fields"]:
        kinds = f["type"]
        if not (isinstance(kinds, list) and len(kinds) == 2 and kinds[1] == "null" and kinds[0] in _SPARK_TYPES):
            raise ValueError(f"field {f['name']!r}: expected a [type, \"null\"] union, got {kinds!r}")
        fields.append((f["name"], kinds[0]))
    return fields


def spark_schema(avro_schema: str) -> T.StructType:
    return T.StructType([T.StructField(n, _SPARK_TYPES[t], True) for n, t in schema_fields(avro_schema)])


class _Bytes:
    """The values of a text or binary column as one run of bytes with the place and size of each; nulls have size 0."""

    def __init__(self, column: pa.Array):
        wide = pc.fill_null(column, b"" if pa.types.is_binary(column.type) else "").cast(pa.large_binary())
        _, offsets, data = wide.buffers()
        offsets = np.frombuffer(offsets, np.int64)[wide.offset:wide.offset + len(wide) + 1] if len(wide) else np.zeros(1, np.int64)
        self.data = np.frombuffer(data, np.uint8) if data and data.size else np.zeros(0, np.uint8)
        self.starts, self.sizes = offsets[:-1], np.diff(offsets)


def _spread(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The places ``start`` to ``start + size`` of all values, one after another."""
    return np.repeat(starts - (np.cumsum(sizes) - sizes), sizes) + np.arange(int(sizes.sum()))


def _put_numbers(out: np.ndarray, at: np.ndarray, numbers: np.ndarray, sizes: np.ndarray) -> None:
    for k in range(int(sizes.max(initial=0))):
        on = sizes > k
        part = (numbers[on] >> np.uint64(7 * k)).astype(np.uint8) & 0x7F
        out[at[on] + k] = part | np.where(sizes[on] > k + 1, 0x80, 0).astype(np.uint8)


def _zigzag(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Whole numbers in Avro's order of small absolute values first, and how many bytes of seven bits each needs."""
    numbers = ((values << 1) ^ (values >> 63)).view(np.uint64)
    sizes = np.ones(values.size, np.int64)
    for k in range(1, 10):
        sizes += numbers >> np.uint64(7 * k) != 0
    return numbers, sizes


def encode_columns(columns: list[pa.Array], kinds: list[str]) -> pa.Array:
    """One Avro record for each row of the columns; a null value takes union branch 1.

    All lengths are found first, so that each column's bytes go straight to their places.
    """
    count = len(columns[0])
    parts, total = [], np.zeros(count, np.int64)
    for column, kind in zip(columns, kinds, strict=True):
        given = column.is_valid().to_numpy(zero_copy_only=False)
        if kind == "string":
            text = _Bytes(column)
            numbers, head = _zigzag(text.sizes)
            body, size = text, head + text.sizes
        elif kind == "double":
            body = pc.fill_null(column, 0.0).to_numpy(zero_copy_only=False).astype("<f8").view(np.uint8).reshape(-1, 8)
            numbers = head = None
            size = np.full(count, 8)
        else:
            numbers, head = _zigzag(pc.fill_null(column, 0).to_numpy(zero_copy_only=False).astype(np.int64))
            body, size = None, head
        size = 1 + np.where(given, size, 0)
        parts.append((kind, given, numbers, head, body, size))
        total += size
    ends = np.cumsum(total)
    out, at = np.zeros(int(ends[-1]) if count else 0, np.uint8), ends - total
    for kind, given, numbers, head, body, size in parts:
        out[at[~given]] = 2
        on = at[given] + 1
        if kind == "double":
            out[on[:, None] + np.arange(8)] = body[given]
        else:
            _put_numbers(out, on, numbers[given], head[given])
        if kind == "string":
            # Nulls have no bytes, so the texts lie side by side.
            first = int(body.starts[0]) if count else 0
            out[_spread(on + head[given], body.sizes[given])] = body.data[first:first + int(body.sizes.sum())]
        at = at + size
    offsets = np.r_[0, ends].astype(np.int64)
    return pa.Array.from_buffers(pa.large_binary(), count, [None, pa.py_buffer(offsets), pa.py_buffer(out)]).cast(pa.binary())


def _take_numbers(data: np.ndarray, at: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The whole numbers that begin at ``at``, and the places behind them."""
    found, at, on = np.zeros(at.size, np.uint64), at.copy(), np.arange(at.size)
    for k in range(10):
        if (at[on] >= ends[on]).any():
            raise AvroDecodeError("record ends inside a number")
        byte = data[at[on]]
        if k == 9 and (byte > 1).any():
            raise AvroDecodeError("number beyond 64 bits")
        found[on] |= (byte & 0x7F).astype(np.uint64) << np.uint64(7 * k)
        at[on] += 1
        on = on[byte >= 0x80]
        if not on.size:
            break
    return (found >> np.uint64(1)).view(np.int64) ^ -(found & np.uint64(1)).view(np.int64), at


def decode_columns(records: pa.Array, fields: list[tuple[str, str]]) -> list[pa.Array]:
    """Inverse of :func:`encode_columns`; raises on a truncated, overlong or malformed record."""
    if records.null_count:
        raise AvroDecodeError("null message value")
    source = _Bytes(records)
    data, at, ends = source.data, source.starts.copy(), source.starts + source.sizes
    columns = []
    for name, kind in fields:
        branch, at = _take_numbers(data, at, ends)
        if ((branch != 0) & (branch != 1)).any():
            raise AvroDecodeError(f"field {name}: a union branch does not exist")
        given = branch == 0
        on, limit = at[given], ends[given]
        if kind == "double":
            if (on + 8 > limit).any():
                raise AvroDecodeError(f"field {name}: double runs past the record")
            values = np.zeros(at.size, "<f8")
            values[given] = data[on[:, None] + np.arange(8)].reshape(-1).view("<f8")
            on = on + 8
        elif kind == "string":
            sizes, on = _take_numbers(data, on, limit)
            if ((sizes < 0) | (sizes > limit - on)).any():
                raise AvroDecodeError(f"field {name}: string runs past the record")
            each = np.zeros(at.size, np.int64)
            each[given] = sizes
            text = pa.py_buffer(data[_spread(on, sizes)])
            on = on + sizes
        else:
            numbers, on = _take_numbers(data, on, limit)
            low, high = _INT_RANGE[kind]
            if ((numbers < low) | (numbers > high)).any():
                raise AvroDecodeError(f"field {name}: a number is out of range for {kind}")
            values = np.zeros(at.size, np.int64)
            values[given] = numbers
        at[given] = on
        if kind == "string":
            missing = pa.array(given).buffers()[1] if not given.all() else None
            column = pa.Array.from_buffers(pa.large_string(), at.size, [missing, pa.py_buffer(np.r_[0, np.cumsum(each)]), text])
            try:
                column.validate(full=True)
            except pa.ArrowInvalid as exc:
                raise AvroDecodeError(f"field {name}: invalid UTF-8") from exc
            columns.append(column.cast(pa.string()))
        else:
            columns.append(pa.array(values, mask=~given).cast(_ARROW_TYPES[kind]))
    if (at != ends).any():
        raise AvroDecodeError("bytes left after a record")
    return columns


_BUILTIN: dict[int, bool] = {}


def builtin_avro(spark: SparkSession) -> bool:
    """Whether Spark's Avro module is loaded in this session (checked once per session)."""
    sid = id(spark)
    if sid not in _BUILTIN:
        try:
            from pyspark.sql.avro.functions import to_avro
            spark.range(1).select(to_avro(F.lit(1))).collect()
            _BUILTIN[sid] = True
        except Exception:
            _BUILTIN[sid] = False
    return _BUILTIN[sid]


def encode_avro(df: DataFrame, avro_schema: str, key: str | None = None,
                use_builtin: bool | None = None) -> DataFrame:
    """``(key, value)`` with one headerless Avro record per row of the schema's fields, in schema order.

    ``key`` names a column cast to string for the message key (null when not given).
    """
    fields = schema_fields(avro_schema)
    names = [n for n, _ in fields]
    typed = df.select((F.col(key).cast("string") if key else F.lit(None).cast("string")).alias("key"),
                      *[F.col(n).cast(_SPARK_TYPES[t]).alias(n) for n, t in fields])
    if use_builtin is None:
        use_builtin = builtin_avro(df.sparkSession)
    if use_builtin:
        from pyspark.sql.avro.functions import to_avro
        return typed.select("key", to_avro(F.struct(*names), avro_schema).alias("value"))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = encode_columns([batch.column(n) for n in names], [kind for _, kind in fields])
            yield pa.RecordBatch.from_arrays([batch.column("key"), values], names=["key", "value"])

    out = T.StructType([T.StructField("key", T.StringType()), T.StructField("value", T.BinaryType())])
    return typed.mapInArrow(encode, out)


def decode_avro(df: DataFrame, avro_schema: str, value: str = "value", keep: list[str] | tuple[str, ...] = (),
                use_builtin: bool | None = None) -> DataFrame:
    """Typed columns from one Avro record per ``value``; a corrupt record fails the job.

    ``keep`` carries other input columns (such as the key) in front.
    """
    fields = schema_fields(avro_schema)
    schema = spark_schema(avro_schema)
    if use_builtin is None:
        use_builtin = builtin_avro(df.sparkSession)
    if use_builtin:
        from pyspark.sql.avro.functions import from_avro
        parsed = from_avro(F.col(value), avro_schema, {"mode": "FAILFAST"})
        return df.select(*keep, parsed.alias("_rec")).select(*keep, "_rec.*")

    keep = list(keep)
    out_schema = T.StructType([df.schema[k] for k in keep] + schema.fields)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cols = [batch.column(k) for k in keep] + decode_columns(batch.column(value), fields)
            yield pa.RecordBatch.from_arrays(cols, names=keep + [n for n, _ in fields])

    return df.select(*keep, value).mapInArrow(decode, out_schema)
