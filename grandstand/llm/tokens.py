"""Tokenize text within a Spark task.

Token ids are packed into binary values as little-endian unsigned 32-bit integers, so Spark can
slice and checksum them without unpacking.
"""

import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from grandstand.llm.batches import to_binary_array, to_bytes_and_offsets

ID_BYTES = 4
REMEMBERED_WORDS = 1_000_000
MAX_CACHED_WORD_LENGTH = 32
ENCODE_BATCH_SIZE = 2048

# Covers every boundary rule in `_find_word_boundaries`, plus similar cases that must not split.
PROBE_TEXT = "It's a test, of the cuts.\nÉté: (один)  two;\n\n3 4.5 \n x  y... don't! New York?\n"


def vocabulary_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in `folder`, which defaults to `$TOKENIZER_DIR`."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class Encoder:
    """Tokenizer wrapper that caches token ids per word without changing the output.

    Typical BPE tokenizers split text into words before merging, so a word's ids do not depend on
    its context. If that does not hold for `PROBE_TEXT`, fall back to tokenizing whole texts.
    """

    def __init__(self, tokenizer_path: str) -> None:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_file(tokenizer_path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._words = self._word_ids = pa.array([], pa.binary())
        probe = pa.array([PROBE_TEXT.encode()])
        self._splits_words = self._by_words(probe) == self._tokenized(probe)
        self.vocabulary_size = self._tokenizer.get_vocab_size()

    def encode(self, texts: pa.Array, end_id: int) -> list[bytes]:
        """Return each text's token ids with `end_id` appended. Texts must not be null."""
        ids = self._by_words(texts) if self._splits_words else self._tokenized(texts)
        end_bytes = end_id.to_bytes(ID_BYTES, "little")
        return [text_ids + end_bytes for text_ids in _to_bytes_list(ids)]

    def _by_words(self, texts: pa.Array) -> pa.Array:
        data, offsets = to_bytes_and_offsets(texts)
        boundaries = _find_word_boundaries(data, offsets)
        words = to_binary_array(data, boundaries).dictionary_encode()
        ids, id_offsets = to_bytes_and_offsets(
            self._look_up(words.dictionary).take(words.indices)
        )
        return to_binary_array(ids, id_offsets[np.searchsorted(boundaries, offsets)])

    def _look_up(self, words: pa.Array) -> pa.Array:
        """Return token ids for distinct `words`, tokenizing only the cache misses."""
        match_indices = pc.index_in(self._words, value_set=words)
        hit_indices = match_indices.drop_null().to_numpy()
        miss_indices = np.delete(np.arange(len(words)), hit_indices)
        new_words = words.take(miss_indices)
        new_ids = self._tokenized(new_words)
        ids = pa.concat_arrays(
            [self._word_ids.filter(match_indices.is_valid()), new_ids]
        )
        self._remember(new_words, new_ids)
        return ids.take(np.argsort(np.concatenate([hit_indices, miss_indices])))

    def _remember(self, words: pa.Array, ids: pa.Array) -> None:
        """Cache short words, evicting the newest entries first as frequent words appear early."""
        is_short = pc.less_equal(pc.binary_length(words), MAX_CACHED_WORD_LENGTH)
        n_retained = max(REMEMBERED_WORDS - len(words), 0)
        self._words = pa.concat_arrays(
            [self._words[:n_retained], words.filter(is_short)]
        )
        self._word_ids = pa.concat_arrays(
            [self._word_ids[:n_retained], ids.filter(is_short)]
        )

    def _tokenized(self, texts: pa.Array) -> pa.Array:
        chunks = [pa.array([], pa.binary())]
        for batch_start in range(0, len(texts), ENCODE_BATCH_SIZE):
            batch = _to_bytes_list(texts.slice(batch_start, ENCODE_BATCH_SIZE))
            decoded_texts = [text.decode(errors="replace") for text in batch]
            encodings = self._tokenizer.encode_batch_fast(
                decoded_texts, add_special_tokens=False
            )
            ids = pa.array(
                [encoding.ids for encoding in encodings], pa.large_list(pa.uint32())
            )
            chunks.append(
                to_binary_array(
                    ids.values.to_numpy(), ids.offsets.to_numpy() * ID_BYTES
                )
            )
        return pa.concat_arrays(chunks)


@lru_cache(maxsize=1)
def encoder_for(tokenizer_path: str) -> Encoder:
    """Return the worker's shared encoder, so its word cache is reused across tasks."""
    return Encoder(tokenizer_path)


def _to_bytes_list(array: pa.Array) -> list[bytes]:
    return array.cast(pa.large_binary()).to_numpy(zero_copy_only=False).tolist()


def _find_word_boundaries(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the text boundaries in `offsets` plus positions in UTF-8 `data` that no token spans.

    Boundaries occur before a space or line feed that follows a visible character, after such a
    line feed if a visible character comes next, and between a letter and a period or comma.
    """
    case_folded = data | 0x20
    is_letter = (case_folded >= ord("a")) & (case_folded <= ord("z"))
    # Two-byte letters: Latin-1 (excluding the multiplication and division signs) and Cyrillic.
    lead = data[:-1]
    is_two_byte = (
        ((lead == 0xC3) & (case_folded[1:] != 0xB7)) | (lead == 0xD0) | (lead == 0xD1)
    )
    is_letter[:-1] |= is_two_byte
    is_letter[1:] |= is_two_byte
    is_visible = is_letter | ((data > ord(" ")) & (data <= ord("~")))
    is_line_feed = data == ord("\n")

    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_visible[:-1] & (is_line_feed | (data == ord(" ")))[1:]
    is_boundary[1:-1] |= is_letter[:-1] & ((data == ord(".")) | (data == ord(",")))[1:]
    is_boundary[2:-1] |= is_visible[:-2] & is_line_feed[1:-1] & is_visible[2:]
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary)
