"""TFRecord files: frame splitting with checksum checks, Example decoding, and
a small writer for producing such files.

Input rows are whole record files: ``(path, content)``.  A frame is an 8-byte
little-endian length ``L``, the masked CRC32C of those 8 bytes, ``L`` payload
bytes and the masked CRC32C of the payload.  ``record_no`` counts frames from 0
in file order, bad ones included.  A frame whose payload check fails is set
aside and reading continues; when fewer than 12 bytes remain, the length check
fails, or the payload and its check do not fit, the rest of the file is a bad
tail and reading stops.

Splitting runs per Arrow batch in ``mapInArrow``: each file is walked once to
find its frames, and the payload checksums of the whole batch are computed
together (``crc32c_many``).  Example payloads are decoded into one generic
``features`` map column; typed columns and the JSON dump are column
expressions over that map.
"""

from __future__ import annotations

import io
import struct
from collections.abc import Callable, Iterator, Sequence
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from quarry.functions import example_proto as ex
from quarry.functions.crc32c import crc32c, mask, masked_many

GOOD = "good"
BAD_CHECKSUM = "bad_checksum"
BAD_TAIL = "bad_tail"
NOT_AN_EXAMPLE = "not_an_example"
END = "end"

FRAME_SCHEMA = (
    "path string, record_no bigint, status string, payload binary, file_bytes bigint, truncated boolean"
)

_FEATURE_TYPE = pa.struct(
    [
        ("kind", pa.string()),
        ("bytes_list", pa.list_(pa.binary())),
        ("text_list", pa.list_(pa.string())),
        ("float_list", pa.list_(pa.float32())),
        ("int64_list", pa.list_(pa.int64())),
    ]
)
FEATURE_DDL = (
    "struct<kind: string, bytes_list: array<binary>, text_list: array<string>, "
    "float_list: array<float>, int64_list: array<bigint>>"
)
EXAMPLE_SCHEMA = f"path string, record_no bigint, features map<string, {FEATURE_DDL}>, error string"

_ARROW_FRAMES = pa.schema(
    [
        ("path", pa.string()),
        ("record_no", pa.int64()),
        ("status", pa.string()),
        ("payload", pa.binary()),
        ("file_bytes", pa.int64()),
        ("truncated", pa.bool_()),
    ]
)
_ARROW_EXAMPLES = pa.schema(
    [
        ("path", pa.string()),
        ("record_no", pa.int64()),
        ("features", pa.map_(pa.string(), _FEATURE_TYPE)),
        ("error", pa.string()),
    ]
)

#: Frames gathered before their checksums are verified and emitted together.
_FLUSH_FRAMES = 20000
#: Payload bytes gathered at most before that, so a batch stays far below 2 GiB.
_FLUSH_BYTES = 64 << 20
#: Records whose decoded values are held as Python objects at a time.
_DECODE_RECORDS = 1000

_HEADER = struct.Struct("<QI")
_CHECK = struct.Struct("<I")


class _FrameBuffer:
    """Rows of one output batch; payload checks are deferred and vectorized."""

    def __init__(self) -> None:
        self.rows: list[tuple] = []
        self.pending: list[int] = []
        self.payloads: list[bytes] = []
        self.checks: list[int] = []
        self.bytes = 0

    @property
    def full(self) -> bool:
        return len(self.payloads) >= _FLUSH_FRAMES or self.bytes >= _FLUSH_BYTES

    def frame(self, path: str, record_no: int, payload: bytes, check: int) -> None:
        self.pending.append(len(self.rows))
        self.payloads.append(payload)
        self.bytes += len(payload)
        self.checks.append(check)
        self.rows.append([path, record_no, None, payload, None, None])

    def row(self, path, record_no, status, payload=None, file_bytes=None, truncated=None) -> None:
        self.rows.append([path, record_no, status, payload, file_bytes, truncated])

    def flush(self) -> pa.RecordBatch | None:
        if not self.rows:
            return None
        if self.pending:
            ok = masked_many(self.payloads) == pa.array(self.checks, pa.uint32()).to_numpy()
            for pos, good in zip(self.pending, ok.tolist()):
                self.rows[pos][2] = GOOD if good else BAD_CHECKSUM
        cols = list(zip(*self.rows))
        batch = pa.RecordBatch.from_arrays(
            [pa.array(c, type=f.type) for c, f in zip(cols, _ARROW_FRAMES)], schema=_ARROW_FRAMES
        )
        self.__init__()
        return batch


def walk(out: _FrameBuffer, path: str, file: BinaryIO, n: int) -> Iterator[pa.RecordBatch]:
    """Add the frames of a file of ``n`` bytes to ``out``, handing on its rows whenever it is full.

    One frame is read at a time, so a file may be larger than memory.
    """
    pos = 0
    record_no = 0
    truncated = False
    while pos < n:
        if n - pos < 12:
            truncated = True
        else:
            header = file.read(12)
            length, length_check = _HEADER.unpack(header)
            if mask(crc32c(header[:8])) != length_check or n - pos - 12 < length + 4:
                truncated = True
        if truncated:
            out.row(path, record_no, BAD_TAIL)
            break
        payload = file.read(length)
        out.frame(path, record_no, payload, _CHECK.unpack(file.read(4))[0])
        record_no += 1
        pos += length + 16
        if out.full:
            yield out.flush()
    out.row(path, record_no, END, file_bytes=n, truncated=truncated)


def _split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    out = _FrameBuffer()
    for batch in batches:
        paths = batch.column("path").to_pylist()
        contents = batch.column("content")
        for i, path in enumerate(paths):
            content = contents[i].as_py() or b""
            yield from walk(out, path, io.BytesIO(content), len(content))
    last = out.flush()
    if last is not None:
        yield last


def read_record_files(spark, folder: str, glob: str = "*") -> DataFrame:
    """Record files under ``folder`` as ``(path, content)`` rows.

    Uses Spark's ``binaryFile`` source, which holds each file in one cell, so a
    single file must stay under 2 GiB.  ``record_source.scan_records`` has no such limit.
    """
    return (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", glob)
        .option("recursiveFileLookup", "true")
        .load(folder)
        .select("path", "content")
    )


def split_frames(files: DataFrame) -> DataFrame:
    """All frames of ``(path, content)`` files with their ``status``.

    ``good`` and ``bad_checksum`` rows carry the payload; a ``bad_tail`` row
    marks where reading stopped; one ``end`` row per file carries the file's
    byte count, whether it ended in a bad tail, and (as ``record_no``) the
    number of frames read.
    """
    return files.select("path", "content").mapInArrow(_split_batches, FRAME_SCHEMA)


# --------------------------------------------------------------------------- Examples


def _feature_value(kind: str | None, values: list) -> dict:
    value = {"kind": kind, "bytes_list": None, "text_list": None, "float_list": None, "int64_list": None}
    if kind == ex.BYTES_LIST:
        value["bytes_list"] = values
        value["text_list"] = [v.decode("utf-8", errors="replace") for v in values]
    elif kind is not None:
        value[kind] = values
    return value


def _decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        paths = batch.column("path").to_pylist()
        records = batch.column("record_no").to_pylist()
        payloads = batch.column("payload")
        features, errors = [], []
        for i in range(len(paths)):
            try:
                decoded = ex.decode_example(payloads[i].as_py() or b"")
                features.append([(k, _feature_value(kind, v)) for k, (kind, v) in decoded.items()])
                errors.append(None)
            except ex.DecodeError as err:
                features.append(None)
                errors.append(str(err))
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(paths, pa.string()),
                pa.array(records, pa.int64()),
                pa.array(features, _ARROW_EXAMPLES.field("features").type),
                pa.array(errors, pa.string()),
            ],
            schema=_ARROW_EXAMPLES,
        )


def decode_examples(frames: DataFrame) -> DataFrame:
    """``path, record_no, features, error`` for ``(path, record_no, payload)`` rows.

    ``features`` maps each feature name to its list kind and values (bytes
    values also as UTF-8 text, invalid sequences replaced); ``error`` is set,
    and ``features`` NULL, when the payload is not a valid Example.
    """
    return frames.select("path", "record_no", "payload").mapInArrow(_decode_batches, EXAMPLE_SCHEMA)


def feature(name: str) -> Column:
    """The feature struct called ``name`` (NULL when missing)."""
    return F.try_element_at(F.col("features"), F.lit(name))


def first(values: Column) -> Column:
    """First element of a list, NULL for a NULL or empty list."""
    return F.try_element_at(values, F.lit(1))


def features_json(features: Column) -> Column:
    """The features as a JSON object in ascending name order; each value holds
    one of ``bytes_list`` (base64 strings), ``float_list`` or ``int64_list``."""
    entries = F.transform(
        F.map_entries(features),
        lambda e: F.struct(
            e["key"].alias("key"),
            F.struct(
                e["value"]["bytes_list"].alias("bytes_list"),
                e["value"]["float_list"].alias("float_list"),
                e["value"]["int64_list"].alias("int64_list"),
            ).alias("value"),
        ),
    )
    ordered = F.array_sort(
        entries,
        lambda a, b: F.when(a["key"] < b["key"], -1).when(a["key"] > b["key"], 1).otherwise(0),
    )
    return F.to_json(F.map_from_entries(ordered))


# --------------------------------------------------------------------------- typed columns

#: List kind that holds the values of a column, by the type of one value.
_KIND_OF = {T.StringType(): ex.BYTES_LIST, T.BinaryType(): ex.BYTES_LIST, T.FloatType(): ex.FLOAT_LIST, T.LongType(): ex.INT64_LIST}


def typed_schema(columns: str) -> str:
    """Where a record stands and what it is, then its features as typed columns.

    ``columns`` is a DDL text such as ``label bigint, tags array<string>``.  Values are
    text, binary, float or bigint, single or in arrays.
    """
    return f"path string, record_no bigint, status string, error string, payload binary, {columns}"


def _column_values(field: T.StructField) -> Callable[[dict], object]:
    """A function from a decoded Example to its value of ``field``.

    A missing feature or one of another kind is NULL, and so is a single value
    whose list is empty.
    """
    name, many = field.name, isinstance(field.dataType, T.ArrayType)
    value_type = field.dataType.elementType if many else field.dataType
    wanted, text = _KIND_OF[value_type], value_type == T.StringType()
    missing = (None, [])

    def value(features: dict) -> object:
        kind, values = features.get(name, missing)
        if kind != wanted:
            return None
        if not many:
            values = values[:1]
        if text:
            values = [v.decode("utf-8", "replace") for v in values]
        return values if many else values[0] if values else None

    return value


def _parts(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """``batch`` in runs of at most ``_DECODE_RECORDS`` rows."""
    return (batch.slice(start, _DECODE_RECORDS) for start in range(0, batch.num_rows, _DECODE_RECORDS))


def typed(frames: Iterator[pa.RecordBatch], schema: T.StructType) -> Iterator[pa.RecordBatch]:
    """Decode batches of frames into rows of :func:`typed_schema`, frame by frame in one pass.

    Only records set aside keep their payload.  Decoded values take many times the
    memory of their payloads, so few records are decoded before their rows are handed on.
    """
    arrow = to_arrow_schema(schema)
    getters = [_column_values(field) for field in schema.fields[5:]]
    for batch in (part for whole in frames for part in _parts(whole)):
        rows: list[list] = [[] for _ in schema.fields]
        names = ("path", "record_no", "status", "payload")
        for path, record_no, status, payload in zip(*(batch.column(name).to_pylist() for name in names), strict=True):
            if status == END:
                continue
            features, error = {}, None
            if status == GOOD:
                try:
                    features, payload = ex.decode_example(payload), None
                except ex.DecodeError as err:
                    status, error = NOT_AN_EXAMPLE, str(err)
            values = [get(features) for get in getters]
            for column, value in zip(rows, (path, record_no, status, error, payload, *values), strict=True):
                column.append(value)
        yield pa.RecordBatch.from_arrays([pa.array(v, f.type) for v, f in zip(rows, arrow, strict=True)], schema=arrow)


def typed_records(files: DataFrame, columns: str) -> DataFrame:
    """All records of ``(path, content)`` files with typed feature columns, read in one pass.

    ``status`` is good, bad_checksum, bad_tail or not_an_example.
    """
    schema = T.StructType.fromDDL(typed_schema(columns))
    return files.select("path", "content").mapInArrow(lambda batches: typed(_split_batches(batches), schema), schema)


# --------------------------------------------------------------------------- writing


def encode_frame(payload: bytes) -> bytes:
    """One framed record: length, its check, payload, payload check."""
    header = struct.pack("<Q", len(payload))
    return (
        header
        + _CHECK.pack(mask(crc32c(header)))
        + payload
        + _CHECK.pack(mask(crc32c(payload)))
    )


def encode_file(payloads: Sequence[bytes]) -> bytes:
    """A whole record file holding ``payloads`` in order."""
    return b"".join(encode_frame(p) for p in payloads)


def encode_rows(df: DataFrame) -> DataFrame:
    """One column ``payload``: each row of ``df`` as an Example.

    Columns are named and typed as for :func:`typed_schema`.  A NULL is a missing
    feature, and an empty array is a feature with an empty list of its kind.  NULLs
    inside an array fail the job, because an Example cannot hold them.
    """
    fields = []
    for field in df.schema:
        many = isinstance(field.dataType, T.ArrayType)
        value_type = field.dataType.elementType if many else field.dataType
        if value_type not in _KIND_OF:
            raise TypeError(f"an Example cannot hold {field.name}, which is {field.dataType.simpleString()}")
        fields.append((field.name, _KIND_OF[value_type], many, value_type == T.StringType()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            payloads = []
            for row in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                features = {}
                for (name, kind, many, text), value in zip(fields, row, strict=True):
                    if value is not None:
                        values = value if many else [value]
                        features[name] = kind, [v.encode() for v in values] if text else values
                payloads.append(ex.encode_example(features))
            yield pa.RecordBatch.from_arrays([pa.array(payloads, pa.binary())], ["payload"])

    return df.mapInArrow(run, "payload binary")
