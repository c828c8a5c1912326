"""Compact binary token files. Ids are stored as Stream VByte-encoded frequency ranks, so common tokens take one byte.

An output directory contains `vocabulary`, a Parquet table of `rank`, `token_id` and `occurrences`, and `shards/`, whose
part files are numbered in document order. Each file is a sequence of shards. A shard holds consecutive documents and is
small enough to decode in one pass. Its little-endian layout, where N is the number of token ids preceding it, is:

    header    the 8 bytes BWTOKEN1; N and the document, token and data byte counts as uint64; body crc32 as uint64
    body      the document ids as int64; their token counts as int64; the control bytes; the data bytes
    trailer   a line feed

Files are written through Spark's text sink, which passes bytes through unchanged and appends the trailer. They are
therefore committed like any other output on any file system Spark supports, and failed tasks leave no partial files.
"""

import struct
import zlib
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from blockweir.functions.quantities import div
from blockweir.llm import stream_vbyte
from blockweir.llm.corpus import (
    select_id_and_text,
    deduplicate_by_id,
    store,
    materialization_settings,
)
from blockweir.llm.tokenizing import TextEncoder
from blockweir.llm.words import (
    to_binary_array,
    flatten_bytes,
    counts_to_offsets,
    text_chunks,
    text_slices,
)

_MAGIC = b"BWTOKEN1"
_HEADER = "<8s5Q"
_VOCABULARY_SCHEMA = "rank bigint, token_id bigint, occurrences bigint"


def write_token_files(
    docs: DataFrame,
    output_dir: str,
    encoder: TextEncoder,
    end_id: int,
    ids_per_shard: int = 2_000_000,
    shards_per_file: int = 16,
) -> None:
    """Tokenize each text in full, append `end_id`, and write the ids to a new directory in ascending `doc_id` order.

    Tokens are ranked by corpus-wide frequency, with ties broken by the smaller id. Documents are never split, so a
    shard may exceed `ids_per_shard` by one document. Null and empty texts produce only `end_id`. Rows with a null id
    are dropped and the rest are deduplicated by id. Other columns are ignored. Empty input produces no shards.
    """
    if not 0 <= end_id < 1 << 24:
        raise ValueError("end_id must be a token id")
    spark = docs.sparkSession
    id_count = max(encoder.vocabulary_size, end_id + 1)
    width = np.min_scalar_type(id_count - 1)
    sorted_docs = (
        deduplicate_by_id(select_id_and_text(docs))
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id")
    )
    encoded = store(
        sorted_docs.mapInArrow(
            partial(_encode_documents, encoder, end_id, width),
            "doc_id bigint, task int, end bigint, ids binary",
        )
    )

    # Only one row per token id and one row per task are collected to the driver.
    partial_counts = encoded.select("ids").mapInArrow(
        partial(_count_tokens, id_count, width), "token_id bigint, count bigint"
    )
    vocabulary = (
        partial_counts.groupBy("token_id")
        .agg(F.sum("count").alias("occurrences"))
        .toArrow()
    )
    vocabulary = vocabulary.sort_by(
        [("occurrences", "descending"), ("token_id", "ascending")]
    )
    ranks = np.zeros(id_count, np.uint32)
    ranks[vocabulary["token_id"].to_numpy()] = np.arange(len(vocabulary))
    task_sizes = dict(encoded.groupBy("task").agg(F.max("end")).collect())
    task_starts = counts_to_offsets(
        [task_sizes.get(task, 0) for task in range(max(task_sizes, default=0))]
    )

    vocabulary_df = spark.createDataFrame(
        vocabulary.add_column(0, "rank", pa.array(np.arange(len(vocabulary))))
    )
    vocabulary_df.coalesce(1).write.parquet(f"{output_dir}/vocabulary")
    shards = encoded.mapInArrow(
        partial(_build_shards, ranks, task_starts, width, ids_per_shard),
        "start bigint, data binary",
    )
    ids_per_file = ids_per_shard * shards_per_file
    partitioned = shards.repartitionById(
        sum(task_sizes.values()) // ids_per_file + 1,
        div("start", ids_per_file).cast("int"),
    )
    with materialization_settings(spark):
        partitioned.sortWithinPartitions("start").select(
            col("data").cast("string")
        ).write.text(f"{output_dir}/shards", "none")


def read_token_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read token files into one row per document: `doc_id`, `start` (global token offset), `n_tokens`, and the original
    `ids` as little-endian unsigned 32-bit integers. A corrupt file raises an error."""
    vocabulary = (
        spark.read.schema(_VOCABULARY_SCHEMA)
        .parquet(f"{input_dir}/vocabulary")
        .toArrow()
        .sort_by("rank")
    )
    token_ids = vocabulary["token_id"].to_numpy().astype("<u4")

    def decode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for content in (content for batch in batches for content in batch["content"]):
            yield from decode_file(memoryview(content.as_buffer()), token_ids)

    files = spark.read.format("binaryFile").load(f"{input_dir}/shards")
    return files.select("content").mapInArrow(
        decode_batches, "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    )


def encode_shard(
    start: int, doc_ids: np.ndarray, lengths: np.ndarray, ranks: np.ndarray
) -> bytes:
    """Serialize the header and body of one shard."""
    control, data = stream_vbyte.encode(ranks)
    body = b"".join([doc_ids.astype("<i8"), lengths.astype("<i8"), control, data])
    return (
        struct.pack(
            _HEADER,
            _MAGIC,
            start,
            len(doc_ids),
            len(ranks),
            len(data),
            zlib.crc32(body),
        )
        + body
    )


def decode_file(buffer: memoryview, token_ids: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Decode a token file, yielding one batch of documents per shard. `token_ids` maps each rank to its token id."""
    header_bytes = struct.calcsize(_HEADER)
    while len(buffer):
        if len(buffer) < header_bytes or bytes(buffer[: len(_MAGIC)]) != _MAGIC:
            raise ValueError("not a token file")
        _, start, n_docs, n_tokens, data_bytes, checksum = struct.unpack_from(
            _HEADER, buffer
        )
        section_offsets = counts_to_offsets(
            [8 * n_docs, 8 * n_docs, -(-n_tokens // 4), data_bytes]
        )
        body = np.frombuffer(buffer, np.uint8, offset=header_bytes)[
            : section_offsets[-1]
        ]
        if zlib.crc32(body) != checksum:
            raise ValueError(f"the shard that starts at id {start} is damaged")
        yield _decode_shard_documents(start, n_tokens, body, section_offsets, token_ids)
        buffer = buffer[header_bytes + len(body) + 1 :]


def _decode_shard_documents(
    start: int,
    n_tokens: int,
    body: np.ndarray,
    section_offsets: np.ndarray,
    token_ids: np.ndarray,
) -> pa.RecordBatch:
    doc_ids, lengths, control, data = (
        body[low:high] for low, high in pairwise(section_offsets)
    )
    offsets = counts_to_offsets(lengths.view("<i8"))
    return pa.record_batch(
        {
            "doc_id": doc_ids.view("<i8"),
            "start": start + offsets[:-1],
            "n_tokens": lengths.view("<i8"),
            "ids": to_binary_array(
                token_ids.take(stream_vbyte.decode(control, data, n_tokens)), offsets
            ),
        }
    )


def _encode_documents(
    encoder: TextEncoder,
    end_id: int,
    width: np.dtype,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield each document's token ids and their `end` offset within the partition."""
    partition_id = TaskContext.get().partitionId()
    token_offset = 0
    for docs in text_chunks(batches):
        ids, counts = encoder.encode(docs["text"])
        offsets = counts_to_offsets(counts + 1)
        terminated_ids = np.insert(ids.astype(width), np.cumsum(counts), end_id)
        partition_ids = np.full(len(docs), partition_id, np.int32)
        yield pa.record_batch(
            {
                "doc_id": docs["doc_id"],
                "task": partition_ids,
                "end": token_offset + offsets[1:],
                "ids": to_binary_array(terminated_ids, offsets),
            }
        )
        token_offset += offsets[-1]


def _count_tokens(
    id_count: int, width: np.dtype, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(id_count, np.int64)
    for batch in batches:
        for chunk in text_slices(batch["ids"]):
            counts += np.bincount(
                flatten_bytes(batch["ids"][chunk])[0].view(width), minlength=id_count
            )
    yield pa.record_batch(
        {"token_id": np.flatnonzero(counts), "count": counts[counts > 0]}
    )


def _build_shards(
    ranks: np.ndarray,
    task_starts: np.ndarray,
    width: np.dtype,
    ids_per_shard: int,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield one shard for each run of consecutive documents with the same `start // ids_per_shard`."""

    def build_shard(start: int, doc_batches: list[pa.RecordBatch]) -> pa.RecordBatch:
        docs = pa.concat_batches(doc_batches)
        data, offsets = flatten_bytes(docs["ids"])
        lengths = np.diff(offsets) // width.itemsize
        shard = encode_shard(
            start, docs["doc_id"].to_numpy(), lengths, ranks.take(data.view(width))
        )
        return pa.record_batch({"start": [start], "data": [shard]})

    buffer, buffer_start, buffer_end = [], 0, 0
    for batch in batches:
        ends = task_starts[batch["task"].to_numpy()] + batch["end"].to_numpy()
        starts = ends - np.diff(flatten_bytes(batch["ids"])[1]) // width.itemsize
        boundaries = (
            np.flatnonzero(
                (starts[1:] != ends[:-1]) | (np.diff(starts // ids_per_shard) != 0)
            )
            + 1
        )
        for low, high in pairwise([0, *boundaries.tolist(), len(batch)]):
            if buffer and (
                starts[low] != buffer_end
                or starts[low] // ids_per_shard != buffer_start // ids_per_shard
            ):
                yield build_shard(buffer_start, buffer)
                buffer = []
            if not buffer:
                buffer_start = int(starts[low])
            buffer.append(batch[low:high])
            buffer_end = ends[high - 1]
    if buffer:
        yield build_shard(buffer_start, buffer)
