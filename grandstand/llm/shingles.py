"""Build each document's set of word shingles, globally ordered with the rarest first.

A corpus has about as many shingles as words, too many to shuffle as individual rows. Instead,
documents are grouped into blocks. Each block sends its distinct shingles as packed arrays to the
tasks that count each hash range, and receives their frequencies. This pre-aggregation limits skew:
even a shingle found in a third of all documents reaches its counting task only once per block.

Each shingle is encoded as an integer, with its document frequency band in the high bits and 57
bits of its hash in the low bits. Sorting these integers gives the global order, which is
partitioned into fragments by their leading bits.
"""

import hashlib
from collections.abc import Iterator
from fractions import Fraction
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from grandstand.llm.batches import (
    to_binary_array,
    split_batches_by_size,
    to_bytes_and_offsets,
)
from grandstand.llm.columns import document_key, document_text
from grandstand.llm.hashing import window_hashes
from grandstand.llm.runtime import get_shuffle_partitions
from grandstand.scratch import materialize

HASH_BITS = 57
# Each fragment spans two frequency bands.
FRAGMENT_SHIFT = HASH_BITS + 1
PARITY_WORDS = 8
TEXT_BYTES_PER_RANGE = 8 << 20

_FREQUENCY_REQUEST_SCHEMA = "block long, range long, codes binary, counts binary"
_FREQUENCY_RESPONSE_SCHEMA = "block long, range long, bands binary"
_SEGMENT_TYPE = pa.struct(
    [("fragment", pa.int32()), ("shingles", pa.list_(pa.int64()))]
)
_ORDERED_SET_SCHEMA = pa.schema(
    [
        ("key", pa.struct([("doc_id", pa.int64()), ("text_hash", pa.int64())])),
        ("n_shingles", pa.int64()),
        ("digest", pa.binary()),
        ("parity", pa.list_(pa.int64())),
        ("segments", pa.list_(_SEGMENT_TYPE)),
    ]
)


def build_ordered_sets(
    documents: DataFrame, shingle_words: int, threshold: Fraction
) -> DataFrame:
    """Return each row's `key`, `n_shingles` and the fields for a similarity join at `threshold`.

    - `segments`: the shingles shared with other rows, sorted and split by fragment.
    - `digest`: a hash of the set, identical for equal sets.
    - `parity`: a bitmap. The Hamming distance between two bitmaps is a lower bound on the size of
      the sets' symmetric difference.

    All three are null if too many shingles are unique to the row for it to reach the threshold.
    """
    texts = documents.select(document_key().alias("key"), document_text())
    blocks = texts.mapInArrow(_pack_blocks, "content binary, text_bytes long")
    blocks = materialize(blocks.withColumn("block", F.monotonically_increasing_id()))
    text_bytes = blocks.agg(F.sum("text_bytes")).first()[0] or 0
    n_ranges = max(
        text_bytes // TEXT_BYTES_PER_RANGE,
        get_shuffle_partitions(documents.sparkSession),
    )

    build_requests = partial(
        _build_frequency_requests, shingle_words=shingle_words, n_ranges=n_ranges
    )
    requests = blocks.mapInArrow(build_requests, _FREQUENCY_REQUEST_SCHEMA)
    by_range = requests.groupBy("range")
    responses = materialize(
        by_range.applyInArrow(_compute_frequency_bands, _FREQUENCY_RESPONSE_SCHEMA)
    )

    def order_block(block: pa.Table, block_responses: pa.Table) -> pa.Table:
        bands, _ = to_bytes_and_offsets(block_responses.sort_by("range")["bands"])
        return _order_block(
            _unpack_block(block["content"][0]), bands, shingle_words, threshold
        )

    cogrouped = blocks.groupBy("block").cogroup(responses.groupBy("block"))
    return cogrouped.applyInArrow(order_block, from_arrow_schema(_ORDERED_SET_SCHEMA))


def hash_shingles(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    """Return each text's sorted, distinct shingle hashes.

    A text with fewer than `shingle_words` words is treated as a single shingle.
    """
    tokenized = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    words = tokenized.flatten().cast(pa.large_binary()).dictionary_encode()
    vocabulary = words.dictionary.to_numpy(zero_copy_only=False)
    vocabulary_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64
    )
    # Leading or trailing whitespace produces empty tokens, which must be dropped.
    indices = words.indices.to_numpy()
    empty_positions = np.flatnonzero(indices == pc.index(words.dictionary, b"").as_py())
    hashes = vocabulary_hashes[np.delete(indices, empty_positions)]
    offsets = tokenized.offsets.to_numpy()
    shingle_hashes = window_hashes(hashes, shingle_words)

    def get_distinct_shingles(start: int, end: int) -> np.ndarray:
        if end - start < shingle_words:
            return window_hashes(hashes[start:end], end - start)
        shingles = np.sort(shingle_hashes[start : end - shingle_words + 1])
        return shingles[np.concatenate([[True], shingles[1:] != shingles[:-1]])]

    bounds = (offsets - np.searchsorted(empty_positions, offsets)).tolist()
    return [get_distinct_shingles(start, end) for start, end in pairwise(bounds)]


def _pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Serialize batches into blocks of compressed text, a third of the size of their shingles."""
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    for batch in split_batches_by_size(batches, "text"):
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, batch.schema, options=options) as writer:
            writer.write_batch(batch)
        block = {
            "content": [sink.getvalue().to_pybytes()],
            "text_bytes": [batch["text"].nbytes],
        }
        yield pa.record_batch(block)


def _unpack_block(content: pa.BinaryScalar) -> pa.RecordBatch:
    options = pa.ipc.IpcReadOptions(use_threads=False)
    return pa.ipc.open_stream(content.as_py(), options=options).read_next_batch()


def _build_frequency_requests(
    batches: Iterator[pa.RecordBatch], shingle_words: int, n_ranges: int
) -> Iterator[pa.RecordBatch]:
    """Yield each block's distinct shingles and their local counts, partitioned by hash range.

    Within a range, 32 bits distinguish shingles well enough. A collision inflates the frequency of
    both shingles consistently across all blocks, so no matching pair is lost.
    """
    for batch in batches:
        for block_id, content in zip(batch["block"], batch["content"]):
            shingle_sets = hash_shingles(_unpack_block(content)["text"], shingle_words)
            shingles, counts = np.unique(
                np.concatenate(shingle_sets), return_counts=True
            )
            range_ids = ((shingles >> 32) * np.uint64(n_ranges) >> 32).astype(np.int64)
            bounds = np.flatnonzero(np.diff(range_ids, prepend=-1, append=n_ranges))
            yield pa.record_batch(
                {
                    "block": pa.repeat(block_id, len(bounds) - 1),
                    "range": range_ids[bounds[:-1]],
                    "codes": to_binary_array(shingles.astype(np.uint32), 4 * bounds),
                    "counts": to_binary_array(
                        np.minimum(counts, 0xFFFF).astype(np.uint16), 2 * bounds
                    ),
                }
            )


def _compute_frequency_bands(questions: pa.Table) -> pa.Table:
    """Compute each code's frequency band: 0 for one document, 1 for two, 2 for up to four, etc."""
    codes, offsets = to_bytes_and_offsets(questions["codes"])
    counts, _ = to_bytes_and_offsets(questions["counts"])
    shingle_idx = pa.array(codes.view(np.uint32)).dictionary_encode().indices.to_numpy()
    bands = np.ceil(np.log2(np.bincount(shingle_idx, counts.view(np.uint16)))).astype(
        np.uint8
    )
    packed_bands = to_binary_array(bands[shingle_idx], offsets // 4)
    return pa.table(
        {
            "block": questions["block"],
            "range": questions["range"],
            "bands": packed_bands,
        }
    )


def _order_block(
    block: pa.RecordBatch, bands: np.ndarray, shingle_words: int, threshold: Fraction
) -> pa.Table:
    """Return one block's `build_ordered_sets` rows, given the bands of its sorted shingles."""
    shingle_sets = hash_shingles(block["text"], shingle_words)
    _, rank_in_block = np.unique(np.concatenate(shingle_sets), return_inverse=True)
    bands_per_set = np.split(
        bands[rank_in_block], np.cumsum([len(hashes) for hashes in shingle_sets])
    )
    rows = []
    for key, hashes, doc_bands in zip(
        block["key"].to_pylist(), shingle_sets, bands_per_set
    ):
        row = {"key": key, "n_shingles": len(hashes)}
        if len(hashes) and int(np.count_nonzero(doc_bands)) >= threshold * len(hashes):
            row |= _build_join_fields(hashes, doc_bands)
        rows.append(row)
    return pa.Table.from_pylist(rows, _ORDERED_SET_SCHEMA)


def _build_join_fields(hashes: np.ndarray, bands: np.ndarray) -> dict:
    shingle_ids = bands.astype(np.int64) << HASH_BITS | (
        hashes >> 64 - HASH_BITS
    ).astype(np.int64)
    shared_ids = np.sort(shingle_ids[bands > 0])
    fragments, starts = np.unique(shared_ids >> FRAGMENT_SHIFT, return_index=True)
    parity_bits = (
        np.bincount(shingle_ids % (64 * PARITY_WORDS), minlength=64 * PARITY_WORDS) & 1
    )
    return {
        "digest": hashlib.blake2b(hashes, digest_size=16).digest(),
        "parity": np.packbits(parity_bits).view(np.int64),
        "segments": list(zip(fragments.tolist(), np.split(shared_ids, starts[1:]))),
    }
