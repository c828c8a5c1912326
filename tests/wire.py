"""Unoptimized reference proto3 encoder and decoder for validating the Spark implementations."""

from blockweir.functions.messages import OPTIONAL, PLAIN, REPEATED


def encode_varint(value: int) -> bytes:
    value %= 2**64
    return (
        bytes([value])
        if value < 128
        else bytes([value % 128 + 128]) + encode_varint(value // 128)
    )


def encode(schema, message: dict) -> bytes:
    data = b""
    for field_number, field in enumerate(schema, start=1):
        value = message.get(field.name)
        if value is None or (
            field.rule == PLAIN and not field.is_message and not value
        ):
            continue
        for item in value if field.rule == REPEATED else [value]:
            if isinstance(item, int):
                data += encode_varint(field_number * 8) + encode_varint(item)
            else:
                payload = (
                    encode(field.kind, item) if field.is_message else item.encode()
                )
                data += (
                    encode_varint(field_number * 8 + 2)
                    + encode_varint(len(payload))
                    + payload
                )
    return data


def records(data: bytes):
    """Yield (field number, wire type, value); raise ValueError at the first malformed field."""
    offset = 0

    def read_bytes(size):
        nonlocal offset
        offset += size
        if offset > len(data):
            raise ValueError("cut short")
        return data[offset - size : offset]

    def read_varint():
        value = 0
        for shift in range(0, 70, 7):
            byte = read_bytes(1)[0]
            value += byte % 128 << shift
            if byte < 128:
                return value
        raise ValueError("too long")

    readers = {
        0: read_varint,
        1: lambda: read_bytes(8),
        2: lambda: read_bytes(read_varint()),
        5: lambda: read_bytes(4),
    }
    while offset < len(data):
        field_number, wire_type = divmod(read_varint(), 8)
        if not 0 < field_number < 2**29 or wire_type not in readers:
            raise ValueError("invalid tag")
        yield field_number, wire_type, readers[wire_type]()


def decode(schema, data: bytes) -> dict:
    wire_records = list(records(data))
    message = {}
    for field_number, field in enumerate(schema, start=1):
        is_length_delimited = field.is_message or field.kind == "string"
        values = [
            _decode_value(field, raw)
            for number, wire_type, raw in wire_records
            if (number, wire_type) == (field_number, 2 if is_length_delimited else 0)
        ]
        default = (
            None
            if field.rule == OPTIONAL
            else _decode_value(field, b"" if is_length_delimited else 0)
        )
        message[field.name] = (
            values if field.rule == REPEATED else (values or [default])[-1]
        )
    return message


def try_decode(schema, data: bytes) -> dict | None:
    try:
        return decode(schema, data)
    except ValueError:
        return None


def _decode_value(field, raw):
    if field.is_message:
        return decode(field.kind, raw)
    return {"string": bytes.decode, "bool": bool}.get(field.kind, int)(raw)
