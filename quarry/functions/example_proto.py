"""Decoding and encoding of ``Example`` records in protobuf wire format.

An Example holds ``features`` (field 1), a map from feature name to a Feature;
a Feature holds exactly one list: ``bytes_list`` (1), ``float_list`` (2,
32-bit floats) or ``int64_list`` (3), each with its values in field 1, packed
or not.  Unknown fields are skipped, as protobuf parsers do; map entries with a
repeated name keep the last one; a Feature that names two list kinds keeps the
last kind, and repeats of one kind are merged.  Anything that cannot be parsed
raises :class:`DecodeError`.

Where the protobuf package is installed, its compiled parser does the decoding; the
plain Python decoder below gives the same answers for valid Examples, only slower.
"""

from __future__ import annotations

import struct

try:
    from google.protobuf import descriptor_pb2, descriptor_pool, message_factory
    from google.protobuf.message import DecodeError as MessageError
except ImportError:
    descriptor_pb2 = None

BYTES_LIST = "bytes_list"
FLOAT_LIST = "float_list"
INT64_LIST = "int64_list"
KINDS = {1: BYTES_LIST, 2: FLOAT_LIST, 3: INT64_LIST}

_VARINT, _FIXED64, _LEN, _FIXED32 = 0, 1, 2, 5


class DecodeError(ValueError):
    """The payload is not a valid Example."""


def _varint(buf: bytes, pos: int, end: int) -> tuple[int, int]:
    result = 0
    shift = 0
    while True:
        if pos >= end:
            raise DecodeError("truncated varint")
        b = buf[pos]
        pos += 1
        result |= (b & 0x7F) << shift
        if not b & 0x80:
            return result & 0xFFFFFFFFFFFFFFFF, pos
        shift += 7
        if shift >= 70:
            raise DecodeError("varint longer than 10 bytes")


def _fields(buf: bytes, pos: int, end: int):
    """Yield ``(field_number, wire_type, value)``; LEN values are ``(start, stop)``."""
    while pos < end:
        key, pos = _varint(buf, pos, end)
        field, wire = key >> 3, key & 7
        if field == 0:
            raise DecodeError("field number 0")
        if wire == _VARINT:
            value, pos = _varint(buf, pos, end)
        elif wire == _FIXED64:
            if pos + 8 > end:
                raise DecodeError("truncated fixed64")
            value, pos = buf[pos : pos + 8], pos + 8
        elif wire == _LEN:
            size, pos = _varint(buf, pos, end)
            if size > end - pos:
                raise DecodeError("length beyond the message")
            value, pos = (pos, pos + size), pos + size
        elif wire == _FIXED32:
            if pos + 4 > end:
                raise DecodeError("truncated fixed32")
            value, pos = buf[pos : pos + 4], pos + 4
        else:
            raise DecodeError(f"unsupported wire type {wire}")
        yield field, wire, value
    if pos != end:
        raise DecodeError("message overruns its length")


def _signed64(v: int) -> int:
    return v - (1 << 64) if v >= 1 << 63 else v


def _list_values(buf: bytes, start: int, stop: int, kind: str, into: list) -> None:
    for field, wire, value in _fields(buf, start, stop):
        if field != 1:
            continue
        if kind == BYTES_LIST:
            if wire == _LEN:
                into.append(bytes(buf[value[0] : value[1]]))
        elif kind == FLOAT_LIST:
            if wire == _FIXED32:
                into.append(struct.unpack("<f", value)[0])
            elif wire == _LEN:
                a, b = value
                if (b - a) % 4:
                    raise DecodeError("packed floats not a multiple of 4 bytes")
                into.extend(struct.unpack(f"<{(b - a) // 4}f", buf[a:b]))
        else:
            if wire == _VARINT:
                into.append(_signed64(value))
            elif wire == _LEN:
                p, b = value
                while p < b:
                    v, p = _varint(buf, p, b)
                    into.append(_signed64(v))


def _feature(buf: bytes, start: int, stop: int) -> tuple[str | None, list]:
    kind: str | None = None
    values: list = []
    for field, wire, value in _fields(buf, start, stop):
        if field in KINDS and wire == _LEN:
            this = KINDS[field]
            if this != kind:
                kind, values = this, []
            _list_values(buf, value[0], value[1], this, values)
    return kind, values


def _message_class():
    """The Example message, described field by field; None without the protobuf package."""
    if descriptor_pb2 is None:
        return None
    field = descriptor_pb2.FieldDescriptorProto
    file = descriptor_pb2.FileDescriptorProto(name="records/example.proto", package="records", syntax="proto3")

    def add(parent, name: str, *fields: tuple):
        message = parent.add(name=name)
        for number, (label, kind, title) in enumerate(fields, 1):
            own = message.field.add(name=title, number=number, label=label, type=field.TYPE_MESSAGE if isinstance(kind, str) else kind)
            if isinstance(kind, str):
                own.type_name = f".records.{kind}"
        return message

    one, many = field.LABEL_OPTIONAL, field.LABEL_REPEATED
    top = file.message_type
    add(top, "Bytes", (many, field.TYPE_BYTES, "value"))
    add(top, "Floats", (many, field.TYPE_FLOAT, "value"))
    add(top, "Integers", (many, field.TYPE_INT64, "value"))
    feature = add(top, "Feature", (one, "Bytes", BYTES_LIST), (one, "Floats", FLOAT_LIST), (one, "Integers", INT64_LIST))
    feature.oneof_decl.add(name="kind")
    for own in feature.field:
        own.oneof_index = 0
    features = add(top, "Features", (many, "Features.FeatureEntry", "feature"))
    add(features.nested_type, "FeatureEntry", (one, field.TYPE_STRING, "key"), (one, "Feature", "value")).options.map_entry = True
    add(top, "Example", (one, "Features", "features"))
    pool = descriptor_pool.DescriptorPool()
    pool.Add(file)
    return message_factory.GetMessageClass(pool.FindMessageTypeByName("records.Example"))


_EXAMPLE = _message_class()


def decode_example(payload: bytes) -> dict[str, tuple[str | None, list]]:
    """Map feature name -> ``(kind, values)``; ``kind`` is None for an empty Feature."""
    if _EXAMPLE is None:
        return decode_plain(payload)
    try:
        found = _EXAMPLE.FromString(payload).features.feature
    except MessageError as err:
        raise DecodeError(str(err) or "not an Example") from err
    kinds = ((name, feature, feature.WhichOneof("kind")) for name, feature in found.items())
    return {name: (kind, list(getattr(feature, kind).value) if kind else []) for name, feature, kind in kinds}


def decode_plain(payload: bytes) -> dict[str, tuple[str | None, list]]:
    """:func:`decode_example` in plain Python."""
    buf = memoryview(payload).tobytes() if not isinstance(payload, bytes) else payload
    features: dict[str, tuple[str | None, list]] = {}
    for field, wire, value in _fields(buf, 0, len(buf)):
        if field != 1 or wire != _LEN:
            continue
        for f2, w2, v2 in _fields(buf, value[0], value[1]):
            if f2 != 1 or w2 != _LEN:
                continue
            name = ""
            feature: tuple[str | None, list] = (None, [])
            for f3, w3, v3 in _fields(buf, v2[0], v2[1]):
                if f3 == 1 and w3 == _LEN:
                    try:
                        name = buf[v3[0] : v3[1]].decode("utf-8")
                    except UnicodeDecodeError as err:
                        raise DecodeError("feature name is not UTF-8") from err
                elif f3 == 2 and w3 == _LEN:
                    feature = _feature(buf, v3[0], v3[1])
            features[name] = feature
    return features


# --------------------------------------------------------------------------- encoding


def _put_varint(out: bytearray, v: int) -> None:
    v &= 0xFFFFFFFFFFFFFFFF
    while True:
        b = v & 0x7F
        v >>= 7
        if v:
            out.append(b | 0x80)
        else:
            out.append(b)
            return


def _put_len(out: bytearray, field: int, body: bytes) -> None:
    _put_varint(out, (field << 3) | _LEN)
    _put_varint(out, len(body))
    out += body


def encode_example(features: dict[str, tuple[str, list]]) -> bytes:
    """Serialize ``name -> (kind, values)`` as an Example (lists packed)."""
    feats = bytearray()
    for name, (kind, values) in features.items():
        lst = bytearray()
        if kind == BYTES_LIST:
            for v in values:
                _put_len(lst, 1, bytes(v))
        elif kind == FLOAT_LIST:
            if values:
                _put_len(lst, 1, struct.pack(f"<{len(values)}f", *values))
        elif kind == INT64_LIST:
            if values:
                packed = bytearray()
                for v in values:
                    _put_varint(packed, v)
                _put_len(lst, 1, bytes(packed))
        else:
            raise ValueError(f"unknown list kind {kind!r}")
        feature = bytearray()
        _put_len(feature, {v: k for k, v in KINDS.items()}[kind], bytes(lst))
        entry = bytearray()
        _put_len(entry, 1, name.encode("utf-8"))
        _put_len(entry, 2, bytes(feature))
        _put_len(feats, 1, bytes(entry))
    out = bytearray()
    _put_len(out, 1, bytes(feats))
    return bytes(out)
