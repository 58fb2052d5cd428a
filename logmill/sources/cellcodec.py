"""Protocol Buffers wire encoding of a row's cells, used as a binary record value.

The message is the one table exports use for a row result: field 1 repeats
a cell message with fields 1 row, 2 family, 3 qualifier, 4 timestamp
(varint), 5 cell type (varint enum) and 6 value.  Encoding and decoding a
record are small pure functions run inside executor tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

# Cell type names and their enum numbers in the export format.
CELL_TYPE_CODES = {
    "Minimum": 0,
    "Put": 4,
    "Delete": 8,
    "DeleteFamilyVersion": 10,
    "DeleteColumn": 12,
    "DeleteFamily": 14,
    "Maximum": 255,
}
CELL_TYPE_NAMES = {code: name for name, code in CELL_TYPE_CODES.items()}


def _varint(value: int) -> bytes:
    value &= (1 << 64) - 1
    out = bytearray()
    while True:
        byte = value & 0x7F
        value >>= 7
        if value:
            out.append(byte | 0x80)
        else:
            out.append(byte)
            return bytes(out)


def _read_varint(data: bytes, pos: int) -> tuple[int, int]:
    result = 0
    shift = 0
    while True:
        if pos >= len(data):
            raise ValueError("truncated varint")
        byte = data[pos]
        pos += 1
        result |= (byte & 0x7F) << shift
        if byte < 0x80:
            return result, pos
        shift += 7
        if shift > 63:
            raise ValueError("varint too long")


def _field_bytes(number: int, payload: bytes) -> bytes:
    return _varint((number << 3) | 2) + _varint(len(payload)) + payload


def _field_varint(number: int, value: int) -> bytes:
    return _varint(number << 3) + _varint(value)


def encode_cell(row_key: bytes, family: bytes, qualifier: bytes, ts: int, cell_type: str, value: bytes) -> bytes:
    """One cell message."""
    if cell_type not in CELL_TYPE_CODES:
        raise ValueError(f"unknown cell type {cell_type!r}")
    return b"".join(
        [
            _field_bytes(1, row_key),
            _field_bytes(2, family),
            _field_bytes(3, qualifier),
            _field_varint(4, ts),
            _field_varint(5, CELL_TYPE_CODES[cell_type]),
            _field_bytes(6, value),
        ]
    )


def encode_result(row_key: bytes, cells: Sequence[tuple[bytes, bytes, int, str, bytes]]) -> bytes:
    """A row result message holding ``cells`` (``family, qualifier, ts, cell_type, value``) in order."""
    return b"".join(_field_bytes(1, encode_cell(row_key, *cell)) for cell in cells)


def _parse_fields(data: bytes) -> list[tuple[int, int | bytes]]:
    fields: list[tuple[int, int | bytes]] = []
    pos = 0
    while pos < len(data):
        tag, pos = _read_varint(data, pos)
        number, wire = tag >> 3, tag & 7
        if wire == 0:
            value, pos = _read_varint(data, pos)
            fields.append((number, value))
        elif wire == 2:
            length, pos = _read_varint(data, pos)
            if pos + length > len(data):
                raise ValueError("truncated field")
            fields.append((number, data[pos : pos + length]))
            pos += length
        elif wire == 1:
            pos += 8
        elif wire == 5:
            pos += 4
        else:
            raise ValueError(f"unsupported wire type {wire}")
    return fields


def decode_result(data: bytes) -> list[tuple[bytes, bytes, bytes, int, str, bytes]]:
    """Cells of a row result message as ``(row, family, qualifier, ts, cell_type, value)``."""
    cells = []
    for number, payload in _parse_fields(data):
        if number != 1 or not isinstance(payload, bytes):
            continue
        cell = {"row": b"", "family": b"", "qualifier": b"", "ts": 0, "type": 4, "value": b""}
        for n, v in _parse_fields(payload):
            key = {1: "row", 2: "family", 3: "qualifier", 4: "ts", 5: "type", 6: "value"}.get(n)
            if key:
                cell[key] = v
        ts = cell["ts"]
        if ts >= 1 << 63:
            ts -= 1 << 64
        cells.append(
            (cell["row"], cell["family"], cell["qualifier"], ts, CELL_TYPE_NAMES.get(cell["type"], str(cell["type"])), cell["value"])
        )
    return cells
