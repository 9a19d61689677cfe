"""Store token ids as length-delimited binary records, with a separate index for shuffled reads.

A folder contains the record files under `records` and a Parquet table under `index`. All numbers
are little-endian. Each record is framed as

    uint64 payload length | uint32 checksum of the length | payload | uint32 checksum of the payload

and its payload is

    bool has_id | int64 doc_id | uint8 bytes per token id (2 or 4) | token ids

Each task attempt writes a uniquely named file, and only files listed in the index are read.
Spark commits the index last, so failed or retried tasks cannot corrupt the dataset.
"""

import struct
import zlib
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from grandstand.errors import MalformedInput
from grandstand.files import Files
from grandstand.llm.batches import split_batches_by_size, chunk_by_size
from grandstand.llm.columns import document_id, document_text
from grandstand.llm.runtime import ship_library, working_tables
from grandstand.llm.tokens import ID_BYTES, encoder_for

# The CRC masking constant used by the LevelDB and TFRecord formats.
CRC_MASK_DELTA = 0xA282EAD8
MAX_OPEN_FILES = 64

_LENGTH = struct.Struct("<Q")
_CHECKSUM = struct.Struct("<I")
_PAYLOAD_HEADER = struct.Struct("<?qB")
_HEADER_BYTES = _LENGTH.size + _CHECKSUM.size

_INDEX_SCHEMA = pa.schema(
    [("file", pa.string())]
    + [
        (name, pa.int64())
        for name in ("offset", "n_bytes", "doc_id", "start", "n_tokens")
    ]
)
_RECORD_SCHEMA = pa.schema(
    [("doc_id", pa.int64()), ("start", pa.int64()), ("ids", pa.binary())]
)


def masked_checksum(data: bytes) -> bytes:
    """Return a CRC-32, masked so that it stays reliable for data with embedded checksums."""
    crc = zlib.crc32(data)
    return _CHECKSUM.pack((((crc >> 15) | (crc << 17)) + CRC_MASK_DELTA) & 0xFFFFFFFF)


def serialize_record(doc_id: int | None, ids: bytes, stored_id_bytes: int) -> bytes:
    packed_ids = np.frombuffer(ids, "<u4").astype(f"<u{stored_id_bytes}").tobytes()
    payload = (
        _PAYLOAD_HEADER.pack(doc_id is not None, doc_id or 0, stored_id_bytes)
        + packed_ids
    )
    length = _LENGTH.pack(len(payload))
    return b"".join(
        (length, masked_checksum(length), payload, masked_checksum(payload))
    )


def parse_record(record: bytes) -> tuple[int | None, bytes]:
    """Return a record's document id and token ids. Raises `MalformedInput` if it is corrupt."""
    length = record[: _LENGTH.size]
    payload = record[_HEADER_BYTES : -_CHECKSUM.size]
    if record[_LENGTH.size : _HEADER_BYTES] != masked_checksum(length):
        raise MalformedInput("The length of a token record fails its checksum")
    if length != _LENGTH.pack(len(payload)):
        raise MalformedInput("A token record is not as long as its header says")
    if record[-_CHECKSUM.size :] != masked_checksum(payload):
        raise MalformedInput("The payload of a token record fails its checksum")
    has_id, doc_id, stored_id_bytes = _PAYLOAD_HEADER.unpack_from(payload)
    ids = np.frombuffer(payload, f"<u{stored_id_bytes}", offset=_PAYLOAD_HEADER.size)
    return doc_id if has_id else None, ids.astype("<u4").tobytes()


def write_records(
    documents: DataFrame, folder: str, tokenizer_path: str, end_id: int
) -> None:
    """Tokenize `text`, append `end_id` and write one record per row, ordered by `doc_id`.

    Null or empty text is encoded as just `end_id`, and record length is unlimited. Null document
    ids sort last, ties are broken by a hash of the text, and duplicate rows are preserved. Other
    columns are ignored. Empty input produces an empty index. Fails if the folder already has an
    index. `folder` and `tokenizer_path` must be accessible from every executor.
    """
    spark = documents.sparkSession
    folder = Files(spark, folder).absolute(folder)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = split_batches_by_size(batches, "text")
        first_batch = next(batches, None)
        if first_batch is not None:
            yield from _write_file(
                chain([first_batch], batches), folder, tokenizer_path, end_id
            )

    # Including the source partition id spreads identical rows across files, which limits skew.
    sort_keys = [F.col("doc_id").asc_nulls_last(), F.xxhash64("text"), F.col("origin")]
    texts = documents.select(
        document_id(), document_text(), F.spark_partition_id().alias("origin")
    )
    sorted_texts = texts.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    ship_library(spark)
    with working_tables(spark):
        index = sorted_texts.mapInArrow(
            write_partition, from_arrow_schema(_INDEX_SCHEMA)
        )
        index.write.parquet(f"{folder}/index")


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read the index of each record's `file`, `offset`, `n_bytes`, `doc_id` and `n_tokens`.

    `start` is the global token offset: the number of tokens in all preceding records.
    """
    index = spark.read.schema(from_arrow_schema(_INDEX_SCHEMA)).parquet(
        f"{folder}/index"
    )
    prior_files = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    file_offsets = (
        index.groupBy("file")
        .agg(F.sum("n_tokens").alias("n_tokens"))
        .select(
            "file",
            F.coalesce(F.sum("n_tokens").over(prior_files), F.lit(0)).alias("before"),
        )
    )
    global_start = F.col("before") + F.col("start")
    return (
        index.join(file_offsets, "file")
        .withColumn("start", global_start)
        .drop("before")
    )


def shuffle_index(index: DataFrame, seed: int) -> DataFrame:
    """Shuffle the index deterministically using `seed`, without moving any token data."""
    return index.orderBy(F.xxhash64(F.lit(seed), "start"))


def read_records(index: DataFrame, folder: str) -> DataFrame:
    """Read and validate the records in `index`, in order, returning `doc_id`, `start` and `ids`."""
    spark = index.sparkSession
    folder = Files(spark, folder).absolute(folder)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in chunk_by_size(
            _fetch_records(batches, folder), lambda row: len(row["ids"])
        ):
            yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)

    ship_library(spark)
    record_locations = index.select("file", "offset", "n_bytes", "start")
    return record_locations.mapInArrow(
        read_partition, from_arrow_schema(_RECORD_SCHEMA)
    )


def scan_records(spark: SparkSession, folder: str) -> DataFrame:
    """Read all records in storage order, using as many partitions as there are files."""
    index = read_index(spark, folder)
    n_files = index.select("file").distinct().count()
    sorted_index = index.repartitionByRange(
        max(1, n_files), "start"
    ).sortWithinPartitions("start")
    return read_records(sorted_index, folder)


def _resolve_records_folder(folder: str) -> tuple[fs.FileSystem, str]:
    """Return the Arrow file system and path of the `records` folder under a Hadoop URI."""
    scheme, _, path = f"{folder}/records".partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), path
    return fs.FileSystem.from_uri(f"{'s3' if scheme == 's3a' else scheme}:{path}")


def _write_file(
    batches: Iterable[pa.RecordBatch], folder: str, tokenizer_path: str, end_id: int
) -> Iterator[pa.RecordBatch]:
    """Write one record file and yield its index entries, with `start` relative to the file."""
    encoder = encoder_for(tokenizer_path)
    stored_id_bytes = 2 if max(encoder.vocabulary_size - 1, end_id) < 1 << 16 else 4
    file_name = f"{TaskContext.get().partitionId():08d}-{uuid4().hex}.rec"
    arrow_fs, path = _resolve_records_folder(folder)
    arrow_fs.create_dir(path)
    offset = start = 0
    with arrow_fs.open_output_stream(
        f"{path}/{file_name}", buffer_size=1 << 20
    ) as stream:
        for batch in batches:
            entries = []
            encoded = encoder.encode(batch["text"], end_id)
            for doc_id, ids in zip(batch["doc_id"].to_pylist(), encoded):
                record, n_tokens = (
                    serialize_record(doc_id, ids, stored_id_bytes),
                    len(ids) // ID_BYTES,
                )
                stream.write(record)
                entries.append(
                    (file_name, offset, len(record), doc_id, start, n_tokens)
                )
                offset, start = offset + len(record), start + n_tokens
            yield pa.record_batch(list(zip(*entries)), schema=_INDEX_SCHEMA)


def _fetch_records(batches: Iterable[pa.RecordBatch], folder: str) -> Iterator[dict]:
    arrow_fs, path = _resolve_records_folder(folder)
    open_cached = lru_cache(MAX_OPEN_FILES)(
        lambda name: arrow_fs.open_input_file(f"{path}/{name}")
    )
    for batch in batches:
        for entry in batch.to_pylist():
            record = open_cached(entry["file"]).read_at(
                entry["n_bytes"], entry["offset"]
            )
            try:
                doc_id, ids = parse_record(record)
            except MalformedInput as error:
                error.add_note(
                    f"It lies at byte {entry['offset']} of {path}/{entry['file']}"
                )
                raise
            yield {"doc_id": doc_id, "start": entry["start"], "ids": ids}
