"""Context-triggered piecewise hashing (Kornblum, 2006): fuzzy hashes robust to local edits.

A rolling hash over the last seven bytes triggers a chunk boundary about once per block size, so
identical content is chunked the same way at any offset. Each chunk hashes to one character. The
fingerprint format is `block size:signature:signature at twice the block size`. Two fingerprints
are compared by the edit distance of their signatures at a common block size.
"""

import string
import zlib
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from grandstand.llm.columns import let
from grandstand.llm.hashing import LOAD_BYTES, MULTIPLIER, sliding_uint64
from grandstand.llm.runtime import ship_library

MIN_BLOCK_SIZE = 3
SIGNATURE_LENGTH = 64
# Without a common substring of this length, any similarity between signatures is coincidental.
COMMON_SUBSTRING_LENGTH = 4
BYTES_PER_STEP = 1 << 20

ALPHABET = string.ascii_uppercase + string.ascii_lowercase + string.digits + "+/"


def piecewise_hash(data: bytes) -> str:
    """Return the fingerprint of `data`, using a block size that roughly fills the signature."""
    block_size = MIN_BLOCK_SIZE
    while block_size * SIGNATURE_LENGTH < len(data):
        block_size *= 2
    boundaries, double_boundaries = _find_chunk_boundaries(data, block_size)
    while block_size > MIN_BLOCK_SIZE and len(boundaries) < SIGNATURE_LENGTH // 2:
        block_size //= 2
        boundaries, double_boundaries = _find_chunk_boundaries(data, block_size)
    return f"{block_size}:{_compute_signature(data, boundaries)}:{_compute_signature(data, double_boundaries)}"


def _find_chunk_boundaries(data: bytes, block_size: int) -> tuple[list[int], list[int]]:
    """Return the chunk end offsets for `block_size` and for twice `block_size`.

    The final chunk covers all data after the last boundary.
    """
    threshold = (1 << 64) // block_size
    max_boundaries = SIGNATURE_LENGTH - 1
    windows = sliding_uint64(bytes(LOAD_BYTES - 1) + data)
    boundaries, double_boundaries = [], []
    for offset in range(0, len(data), BYTES_PER_STEP):
        # Set the oldest of the eight bytes to 0xFF. This leaves a seven-byte window and stops
        # runs of zeros from always triggering a boundary.
        rolling_hashes = (
            windows[offset : offset + BYTES_PER_STEP] | np.uint64(0xFF)
        ) * MULTIPLIER
        triggers = np.flatnonzero(rolling_hashes < threshold)
        double_triggers = triggers[rolling_hashes[triggers] < threshold // 2]
        boundaries += (
            triggers[: max_boundaries - len(boundaries)] + (offset + 1)
        ).tolist()
        double_boundaries += (
            double_triggers[: max_boundaries - len(double_boundaries)] + (offset + 1)
        ).tolist()
    return boundaries, double_boundaries


def _compute_signature(data: bytes, boundaries: list[int]) -> str:
    chunk_ranges = pairwise([0, *boundaries, len(data)])
    return "".join(
        [
            ALPHABET[zlib.crc32(data[a:b]) % len(ALPHABET)]
            for a, b in chunk_ranges
            if a < b
        ]
    )


def fingerprint(text: Column) -> Column:
    """Compute the fingerprint of each text without truncation. Null or empty text gives `3::`.

    The result depends only on the text, so equal texts and duplicate rows get equal fingerprints.
    """

    def hash_texts(texts: pa.Array) -> pa.Array:
        return pa.array(
            [piecewise_hash(data.as_py() or b"") for data in texts], pa.string()
        )

    ship_library(SparkSession.active())
    return F.arrow_udf(hash_texts, "string")(text.cast("binary"))


def fingerprint_similarity(left: Column, right: Column) -> Column:
    """Return the similarity of two fingerprints in [0, 1]: 1 if equal, null if either is null.

    Fingerprints whose block sizes differ by more than a factor of two have a similarity of 0.
    """

    def compare_signatures(one: Column, other: Column) -> Column:
        block_size = one[0].cast("long")
        other_block_size = other[0].cast("long")
        best_similarity = F.greatest(
            _edit_similarity(one[1], other[1]), _edit_similarity(one[2], other[2])
        )
        return (
            F.when(block_size == other_block_size, best_similarity)
            .when(
                block_size * 2 == other_block_size, _edit_similarity(one[2], other[1])
            )
            .when(
                block_size == other_block_size * 2, _edit_similarity(one[1], other[2])
            )
            .otherwise(0.0)
        )

    parts = F.array(F.split(left, ":"), F.split(right, ":"))
    similarity = let(parts, lambda pair: compare_signatures(pair[0], pair[1]))
    return F.when(left == right, 1.0).when(left != right, similarity)


def _edit_similarity(one: Column, other: Column) -> Column:
    """Return 1 minus the edit distance of two signatures, normalized by the longer length.

    Signatures with no common substring of `COMMON_SUBSTRING_LENGTH` characters score 0.
    """

    def extract_ngrams(signature: Column) -> Column:
        return F.regexp_extract_all(
            signature, F.lit(f"(?=(.{{{COMMON_SUBSTRING_LENGTH}}}))"), 1
        )

    distance = F.levenshtein(one, other) / F.greatest(F.length(one), F.length(other))
    return F.when(
        F.arrays_overlap(extract_ngrams(one), extract_ngrams(other)), 1 - distance
    ).otherwise(0.0)
