"""Secrets in texts: known forms, and strings near sensitive words that don't compress.

Known forms are assignments to names like ``password``, access key ids and long runs of hexadecimal digits.  Beyond them,
each long string that begins soon after a sensitive word is measured: how many bytes does it add when the text around it
is compressed by zstandard, primed with common identifiers?  Names and prose repeat what the dictionary or the
text holds and add few bytes.  Random credentials add almost their full information.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterator
from functools import cache

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructField, StructType

from eventpipe.sources.tables import read_table

KINDS = ("assign", "access", "hex", "novel")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.ASCII | re.IGNORECASE)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{16,}")
#: Words near which every long string is measured, and within how many characters the string begins, on that line or the next.
SENSITIVE = re.compile(r"passw|passphrase|pwd|secret|token|credential|private|signature|api.?key|auth", re.ASCII | re.IGNORECASE)
REACH = 100
#: Where a string can begin: after white space, a quote, a bracket, or the sign of an assignment.
BEGIN = re.compile(r"""(?:(?<![!-~])|(?<=["'])(?![,}\]])|(?<=[=:(<]))(?=[!#-&*-9;?-~])""")
#: A name with the sign that assigns a value to it, as in settings, JSON and the query of a URL.
NAME = re.compile(r"""(?:[{\[,;?&]*["']?[A-Za-z_.-]{3,}+["']?(?:=|:(?!//))["']?)++""")
#: A string of 16 or more signs: up to its closing quote, or else to white space, the next field or the host of a URL.
STRING = re.compile(r"""(?<=")[!#-~]{16,}+(?=")|(?<=')[!-&(-~]{16,}+(?=')"""
                    r"""|(?:(?!&[A-Za-z_.-]{2,}+=|@(?:localhost|[a-z0-9-]++(?:\.[a-z0-9-]++)+)[:/]|"(?:[],;)}>]|(?![!-~])))"""
                    r"""[!-&*-;=?-~]){16,}+""")
PART = re.compile(r"""[^=:&?"',;@]{16,}""")
#: A line that is one string, such as those of a key file, of which the last may be short.
LINE = re.compile(r"[\x20\x09]*([!-~]{8,}+)\r?(?=\n|\Z)")
#: Identifiers and values that often stand in code and settings; they prime the compressor.
IDENTIFIERS = """access_token refresh_token client_secret client_id secret_key private_key public_key api_key api_token
auth_token authorization authentication bearer basic password passphrase username user_name email address localhost
127.0.0.1 example.com https://www. http://api. /usr/local/bin /etc/ssl/certs/ production development staging testing default
config settings environment variable process.env os.environ getenv required optional true false null none undefined
placeholder changeme your_password_here your_api_key_here xxxxxxxxxxxxxxxx 0000000000000000 1234567890 abcdefghijklmnop
return function import export class public static final string integer boolean object request response header session
cookie signature encryption certificate database connection server client service account credentials expires"""
AROUND = 400

SPAN = StructType([StructField("kind", StringType()), StructField("start", IntegerType()),
                   StructField("end", IntegerType()), StructField("novelty", IntegerType())])


@cache
def _compressor(identifiers: str) -> zstandard.ZstdCompressor:
    words = zstandard.ZstdCompressionDict(identifiers.encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    return zstandard.ZstdCompressor(level=9, dict_data=words, write_content_size=False)


def novelty(text: str, start: int, end: int, identifiers: str = IDENTIFIERS) -> int:
    """Bytes that ``text[start:end]`` adds to the compressed text around it."""
    around = (text[max(0, start - AROUND):start] + " " + text[end:end + AROUND] + "\n").encode()
    press = _compressor(identifiers).compress
    return max(0, len(press(around + text[start:end].encode())) - len(press(around)))


def strings_near_words(text: str) -> Iterator[tuple[int, int]]:
    """Start and end of each long string that begins within reach of a sensitive word; none overlap."""
    at = 0
    for word in SENSITIVE.finditer(text):
        last = word.end() + REACH + 2
        line_end = text.find("\n", word.end(), last)
        if line_end >= 0 and (next_end := text.find("\n", line_end + 1, last)) >= 0:
            last = next_end
        for begin in BEGIN.finditer(text, max(at, word.end()), last):
            if begin.start() < at:
                continue
            if name := NAME.match(text, begin.start()):
                at = name.end()
            if string := STRING.match(text, max(at, begin.start())):
                at = string.end()
                yield string.span()


def _joined(spans: list[tuple[int, int]]) -> tuple[list[int], list[int]]:
    """Starts and ends of the stretches that the spans cover together."""
    starts, ends = [], []
    for start, end in sorted(spans):
        if ends and start <= ends[-1]:
            ends[-1] = max(ends[-1], end)
        else:
            starts.append(start)
            ends.append(end)
    return starts, ends


def secrets_in(text: str | None, identifiers: str = IDENTIFIERS) -> list[tuple[str, int, int, int]]:
    """Kind, start, end (exclusive) and novelty of each secret of a whole text, by start and then kind; null has none.

    Positions count code points.  A string found by its novelty is left out where known forms cover all of it but
    closing punctuation.  It must hold letters and digits and add at least 3.4 bits per character; of a string that
    adds less, the parts between signs such as ``=`` and ``&`` are measured.
    """
    if not text:
        return []
    found = [(0, *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= 12]
    found += [(1, *m.span()) for m in ACCESS.finditer(text) if len(m[0]) >= 18]
    found += [(2, *m.span()) for m in HEX.finditer(text)]
    spans = [(start, kind, end, novelty(text, start, end, identifiers)) for kind, start, end in found]

    starts, ends = _joined([(start, end) for _, start, end in found])

    def covered(start: int, end: int) -> bool:
        known = bisect_right(starts, start) - 1
        return known >= 0 and start + len(text[start:end].rstrip(".,;:\"")) <= ends[known]

    def measure(start: int, end: int) -> bool:
        own = text[start:end]
        if not (re.search("[0-9]", own) and re.search("[A-Za-z]", own)):
            return False
        added = novelty(text, start, end, identifiers)
        if added * 8 >= 3.4 * (end - start):
            spans.append((start, 3, end, added))
            return True
        return False

    lines_end = 0
    for start, end in strings_near_words(text):
        if start < lines_end:
            continue
        if not covered(start, end) and measure(start, end):
            # A secret may go on over lines that hold nothing else.
            while text[end:end + 1] == "\n" and (line := LINE.match(text, end + 1)) and measure(*line.span(1)):
                lines_end = end = line.end(1)
        elif not covered(start, end):
            for part in PART.finditer(text, start, end):
                if part.span() != (start, end) and not covered(*part.span()):
                    measure(*part.span())
    return [(KINDS[kind], start, end, added) for start, kind, end, added in sorted(spans)]


def redact(text: str | None, mark: str = "[SECRET]") -> str | None:
    """The text with each secret replaced by ``mark``; secrets that overlap become one mark."""
    out, at = [], 0
    for _, start, end, _ in secrets_in(text):
        if start >= at:
            out += [text[at:start], mark]
        at = max(at, end)
    return "".join([*out, text[at:]]) if out else text


def find_secrets(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``secrets``, an array of kind, start, end and novelty, for every row; other columns are ignored."""
    schema = StructType([StructField("doc_id", LongType()), StructField("secrets", ArrayType(SPAN))])
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("novelty", pa.int32())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = [[dict(zip(SPAN.names, s, strict=True)) for s in secrets_in(t.as_py())] for t in batch["text"]]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(spans, kind)], names=schema.names)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, schema)


def redact_secrets(docs: DataFrame) -> DataFrame:
    """``docs`` with the secrets in ``text`` replaced by a mark; a column ``n_chars`` follows the new length.

    Every row and column stays, and null texts stay null.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.schema.get_field_index("text")
            yield batch.set_column(at, batch.schema.field(at), pa.array([redact(t.as_py()) for t in batch["text"]], batch["text"].type))

    clean = docs.mapInArrow(run, docs.schema)
    if "n_chars" in docs.columns:
        length = F.when(F.col("n_chars").isNotNull(), F.length("text"))
        clean = clean.withColumn("n_chars", length.cast(docs.schema["n_chars"].dataType))
    return clean


def document_secrets(spark: SparkSession, base: str) -> DataFrame:
    """Counts, a digest of the known forms and all spans for every document of a data folder."""
    found = find_secrets(read_table(spark, base, "documents"))
    known = F.filter("secrets", lambda s: s.kind != "novel")
    count = lambda kind: F.size(F.filter("secrets", lambda s: s.kind == kind)).cast("long")
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")
    return found.select("doc_id", count("assign").alias("n_assign"), count("access").alias("n_access"),
                        count("hex").alias("n_hex"), F.sha2(joined(known), 256).alias("base_sha256"),
                        joined(F.col("secrets")).alias("spans"))
