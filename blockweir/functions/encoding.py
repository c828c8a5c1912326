"""Columnar encoding of rows as proto3 messages.

Spark's built-in `to_protobuf` requires an extra JAR. This module encodes each field of an Arrow batch with
vectorized kernels and concatenates the results, so no Python code runs per block, transaction or log.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import BinaryType, StructField, StructType

from blockweir.functions.batches import limit_arrow_batch_size, slice_batches
from blockweir.functions.messages import PLAIN, REPEATED, Field, Layout

_VARINT, _LENGTH_DELIMITED = 0, 2


def with_encoded_message(
    df: DataFrame, layout: Layout, output_col: str, drop: Sequence[str] = ()
) -> DataFrame:
    """Serialize the columns in `layout` into a binary `output_col` and remove the columns in `drop`.

    Fields are written in field number order. Null fields are omitted, as are plain scalars that are empty or zero.
    """
    limit_arrow_batch_size(df.sparkSession)
    passthrough_df = df.drop(*drop)
    passthrough_cols = passthrough_df.columns

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            yield batch.select(passthrough_cols).append_column(
                output_col, _encode_messages(batch.to_struct_array(), layout)
            )

    # Unlike a scalar UDF, mapInArrow does not make Spark buffer the wide input rows while waiting for results.
    return df.mapInArrow(
        encode,
        StructType([*passthrough_df.schema, StructField(output_col, BinaryType())]),
    )


def _encode_messages(messages: pa.StructArray, layout: Layout) -> pa.BinaryArray:
    fields = [
        _encode_field(pc.struct_field(messages, field.name), field, field_number)
        for field_number, field in enumerate(layout, 1)
    ]
    encoded = pc.binary_join_element_wise(*fields, b"", null_handling="replace")
    return (
        pc.if_else(messages.is_valid(), encoded, None)
        if messages.null_count
        else encoded
    )


def _encode_field(values: pa.Array, field: Field, field_number: int) -> pa.BinaryArray:
    if field.rule != REPEATED:
        return _encode_records(values, field, field_number)
    end_offsets = np.cumsum(values.value_lengths().fill_null(0).to_numpy())
    records = _encode_records(values.flatten(), field, field_number).fill_null(b"")
    return pc.binary_join(
        pa.ListArray.from_arrays(np.append(0, end_offsets), records), b""
    )


def _encode_records(
    values: pa.Array, field: Field, field_number: int
) -> pa.BinaryArray:
    """Encode each value with its tag, plus a length prefix for strings and messages. Omitted values become null."""
    if field.is_message or field.kind == "string":
        payloads = (
            _encode_messages(values, field.kind)
            if field.is_message
            else values.cast(pa.binary())
        )
        wire_type = _LENGTH_DELIMITED
        varint_values = pc.binary_length(payloads)
    else:
        wire_type = _VARINT
        varint_values = values
        payloads = b""
    unsigned = varint_values.cast(pa.int64()).fill_null(0).to_numpy().view(np.uint64)
    is_present = (
        pa.array(unsigned != 0)
        if field.rule == PLAIN and not field.is_message
        else varint_values.is_valid()
    )
    tag = _encode_varints(np.array([field_number << 3 | wire_type], np.uint64))[0]
    return pc.binary_join_element_wise(
        tag, pc.if_else(is_present, _encode_varints(unsigned), None), payloads, b""
    )


def _encode_varints(values: np.ndarray) -> pa.BinaryArray:
    """Encode values as varints: 7 bits per byte, least significant first, with the high bit as continuation bit."""
    max_bits = max(int(values.max(initial=0)).bit_length(), 1)
    shifted = values[:, None] >> np.arange(0, max_bits, 7, dtype=np.uint64)
    byte_mask = shifted > 0
    byte_mask[:, 0] = True
    data = np.where(shifted > 127, shifted | 128, shifted).astype(np.uint8)[byte_mask]
    offsets = np.append(0, np.cumsum(byte_mask.sum(axis=1))).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(), len(values), [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    )
