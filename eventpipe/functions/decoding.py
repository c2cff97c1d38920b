"""Standard decoding of feed payloads.

A payload that is not exactly one JSON object decodes to all-null fields.  A
missing, null or wrongly typed field is null while the other fields still
decode (Spark's partial JSON results).  Strings take any JSON value's text;
int and bigint fields take only integer literals in range; double fields take
any JSON number.  Text times are valid only as ``yyyy-MM-dd HH:mm:ss`` in UTC.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
TIME_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"

# Quoted NaN / Infinity is no number, and single quotes are no JSON.
JSON_OPTIONS = {"allowNonNumericNumbers": "false", "allowSingleQuotes": "false", "mode": "PERMISSIVE"}
#: A field that payloads don't have.  It marks the object that is set behind each payload before both are parsed as a list.
END = "\0end"


def _parse(payload: Column, schema: T.StructType) -> Column:
    """The payload and the object behind it, as a list; anything else means that the payload wasn't one whole value."""
    item = T.StructType([*schema.fields, T.StructField(END, T.IntegerType())])
    return F.from_json(F.concat(F.lit("["), payload, F.lit(',{"\\u0000end":1}]')), T.ArrayType(item), JSON_OPTIONS)


def _is_whole(docs: Column) -> Column:
    return F.coalesce((F.size(docs) == 2) & F.get(docs, 0).isNotNull() & (F.get(docs, 1)[END] == 1), F.lit(False))


def _fields(docs: Column, schema: T.StructType) -> Column:
    return F.struct(*(F.get(docs, 0)[f.name].alias(f.name) for f in schema.fields))


def is_json_object(payload: Column) -> Column:
    """True when the text is exactly one JSON object."""
    return F.transform(F.array(_parse(payload, T.StructType([]))), _is_whole)[0]


def decode_json(payload: Column, schema: T.StructType | str) -> Column:
    """The payload as a struct of ``schema``, which may be a DDL text; null when it is not one JSON object."""
    schema = T.StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return F.transform(F.array(_parse(payload, schema)), lambda docs: F.when(_is_whole(docs), _fields(docs, schema)))[0]


def parse_event_time(text: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` text as a UTC timestamp; anything else is null."""
    return F.when(text.rlike(TIME_PATTERN), F.try_to_timestamp(text, F.lit(TIME_FORMAT)))


def decode_feed(df: DataFrame, schema: T.StructType, payload: str = "payload",
                keep: list[str] | tuple[str, ...] | None = None, flag: str | None = None) -> DataFrame:
    """Decode a feed's payload column into top-level fields.

    ``keep`` names the archive columns to carry along (all of them when None);
    ``flag`` names an optional boolean column telling whether the payload was
    one JSON object.

    The parsed document passes through a one-element ``inline`` generator.
    Filters on decoded fields then stay above the generator instead of being
    pushed down with a second copy of the JSON parse, so every payload is
    parsed exactly once.
    """
    keep = list(df.columns if keep is None else keep)
    docs = F.col("_docs")
    parsed = df.select(*keep, F.inline(F.array(F.struct(_parse(F.col(payload), schema).alias("_docs")))))
    out = parsed.select(*keep, docs, _is_whole(docs).alias("_whole"))
    return out.select(*keep, *([F.col("_whole").alias(flag)] if flag else []),
                      *(F.when(F.col("_whole"), F.get(docs, 0)[f.name]).alias(f.name) for f in schema.fields))
