"""Encode texts as token ids using a Hugging Face `tokenizers` file."""

import os
from pathlib import Path
from string import ascii_letters, punctuation, whitespace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from plumecast.llm.batches import (
    WorkerCache,
    sizes_to_offsets,
    byte_sizes,
    concat_bytes,
    ranges,
    segment_sums,
    slices_by_weight,
)

# Token ids are serialized between operators as little-endian unsigned 32-bit integers.
ID_TYPE = np.dtype("<u4")

_BYTES_PER_BATCH = 2**19
_WORDS_PER_CALL = 256
_KEY_BYTES = 16
_BLANK, _LETTER, _MARK, _OTHER = range(4)
_PROBE_TEXT = " th e\tin\ng\r\n\x0b\x0cIt 's 1 2 . . é  x, it's.,! e.g. " + "s".join(
    punctuation
)


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in `folder`, which defaults to the TOKENIZER_DIR environment variable."""
    if not (folder := folder or os.environ.get("TOKENIZER_DIR")):
        raise ValueError(
            f"set TOKENIZER_DIR to the folder that holds {name}, or pass that folder"
        )
    return os.path.join(folder, name)


class Encoder:
    """Encodes whole texts without added special tokens, truncation or padding.

    If the tokenizer drops whitespace and never merges across it or from an ASCII letter into punctuation, texts are
    split into words at those boundaries and only cache misses are tokenized. Words of up to 16 bytes are stored in a
    direct-mapped cache of `cached_words` slots and evicted on collision. Caching does not change the token ids.
    """

    def __init__(self, tokenizer_json: str, cached_words: int = 2**21):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = tokenizer = Tokenizer.from_str(tokenizer_json)
        tokenizer.no_truncation()
        tokenizer.no_padding()

        added_tokens = " ".join(
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        )
        char_classes = {
            _BLANK: whitespace,
            _LETTER: ascii_letters,
            _MARK: set(punctuation) - set(added_tokens),
        }
        self._kinds = bytes(
            next(
                (
                    class_id
                    for class_id in char_classes
                    if chr(code) in char_classes[class_id]
                ),
                _OTHER,
            )
            for code in range(256)
        )
        probe = f"{_PROBE_TEXT} {added_tokens} ".encode()
        ids_per_word = [
            self._ids(probe[start:end].decode())
            for start, end in zip(*self._word_spans(probe))
        ]
        self._by_word = self._ids(probe.decode()) == sum(ids_per_word, [])

        suffix = getattr(tokenizer.model, "end_of_word_suffix", None)
        vocabulary = tokenizer.get_vocab()
        self._ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self._ends_word[
            [i for token, i in vocabulary.items() if suffix and token.endswith(suffix)]
        ] = True
        # Each cache slot holds both halves of a word's key, its offset in the token id pool, and its token count.
        self._slots = np.zeros((cached_words, 4), np.int64)
        self._pool, self._pooled = np.zeros(0, ID_TYPE), 0

    def encode(self, texts: pa.Array, eos_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids, with `eos_id` after each text, and the token count per text."""
        encode_batch = self._encode_by_word if self._by_word else self._encode_whole
        encoded_batches = [
            encode_batch(texts[rows].fill_null(""))
            for rows in slices_by_weight(byte_sizes(texts), _BYTES_PER_BATCH)
        ]
        token_ids, token_counts = map(np.concatenate, zip(*encoded_batches))
        return np.insert(token_ids, np.cumsum(token_counts), eos_id), token_counts + 1

    def _encode_whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        sequences = [np.array(self._ids(text), ID_TYPE) for text in texts.to_pylist()]
        return np.concatenate(sequences), np.array(
            [len(sequence) for sequence in sequences]
        )

    def _encode_by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        padded = pc.binary_join_element_wise("", texts, "", " ")
        data = concat_bytes(padded).tobytes()
        starts, ends = self._word_spans(data)
        pool_offsets, token_counts = self._look_up(data, starts, ends - starts)
        word_counts = np.diff(
            np.searchsorted(starts, sizes_to_offsets(byte_sizes(padded)))
        )
        return self._pool.take(ranges(pool_offsets, token_counts)), segment_sums(
            token_counts, word_counts
        )

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
            0
        ].ids

    def _word_spans(self, data: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end offsets of each word. `data` must begin and end with whitespace."""
        char_classes = np.frombuffer(data.translate(self._kinds), np.uint8)
        is_space = char_classes == _BLANK
        boundaries = (
            np.flatnonzero(
                (is_space[:-1] != is_space[1:])
                | (char_classes[:-1] == _LETTER) & (char_classes[1:] == _MARK)
            )
            + 1
        )
        start_indices = np.flatnonzero(~is_space.take(boundaries))
        return boundaries.take(start_indices), boundaries.take(start_indices + 1)

    def _look_up(
        self, data: bytes, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's pool offset and token count, tokenizing any cache misses."""
        if self._pooled > 4 * len(self._slots):
            self._slots[:] = self._pooled = 0
        keys = _keys(data, starts, lengths)
        hashes = (keys[0] * 0x2545F4914F6CDD1D + keys[1] * 0x1E3779B97F4A7C15).view(
            np.uint64
        ) >> 32
        slots = (hashes * len(self._slots) >> 32).view(np.int64)
        entries = self._slots.take(slots, axis=0)
        misses = np.flatnonzero(
            (entries[:, 0] != keys[0])
            | (entries[:, 1] != keys[1])
            | (lengths > _KEY_BYTES)
        )

        word_bytes = np.frombuffer(data, np.uint8).take(
            ranges(starts[misses], lengths[misses])
        )
        buffers = [
            None,
            pa.py_buffer(sizes_to_offsets(lengths[misses])),
            pa.py_buffer(word_bytes),
        ]
        encoded = pa.Array.from_buffers(
            pa.large_string(), len(misses), buffers
        ).dictionary_encode()
        entries[misses] = np.column_stack(
            [
                keys[0][misses],
                keys[1][misses],
                self._add(encoded.dictionary)[encoded.indices],
            ]
        )
        cacheable = misses[lengths[misses] <= _KEY_BYTES]
        self._slots[slots[cacheable]] = entries[cacheable]
        return entries[:, 2].copy(), entries[:, 3].copy()

    def _add(self, words: pa.Array) -> np.ndarray:
        """Append the words' token ids to the pool and return one (offset, token count) row per word."""
        is_alpha = pc.utf8_is_alpha(words).to_numpy(zero_copy_only=False)
        id_chunks = [np.zeros(0, ID_TYPE)]
        count_chunks = [np.zeros(0, np.int64)]
        for alpha_only in (False, True):
            subset = (
                words.filter(is_alpha == alpha_only)
                .to_numpy(zero_copy_only=False)
                .tolist()
            )
            for start in range(0, len(subset), _WORDS_PER_CALL):
                token_ids, token_counts = self._encode_words(
                    subset[start : start + _WORDS_PER_CALL], alpha_only
                )
                id_chunks.append(token_ids)
                count_chunks.append(token_counts)
        token_counts = np.concatenate(count_chunks)
        pool_spans = np.zeros((len(words), 2), np.int64)
        offsets = self._pooled + sizes_to_offsets(token_counts)
        pool_spans[np.argsort(is_alpha, kind="stable")] = np.column_stack(
            [offsets[:-1], token_counts]
        )
        if offsets[-1] > len(self._pool):
            self._pool.resize(offsets[-1] * 5 // 4, refcheck=False)
        self._pool[offsets[0] : offsets[-1]], self._pooled = (
            np.concatenate(id_chunks),
            offsets[-1],
        )
        return pool_spans

    def _encode_words(
        self, words: list[str], alpha_only: bool
    ) -> tuple[np.ndarray, np.ndarray]:
        if alpha_only:
            # Each word has at least one end-of-word token. If each has exactly one, they mark the word boundaries.
            token_ids = np.array(self._ids(" ".join(words)), ID_TYPE)
            if len(ends := np.flatnonzero(self._ends_word[token_ids])) == len(words):
                return token_ids, np.diff(ends, prepend=-1)
        encoding = self._tokenizer.encode(
            words, is_pretokenized=True, add_special_tokens=False
        )
        return np.array(encoding.ids, ID_TYPE), np.bincount(
            np.array(encoding.word_ids, int), minlength=len(words)
        )


def _keys(data: bytes, starts: np.ndarray, lengths: np.ndarray) -> list[np.ndarray]:
    """Pack each word's first 16 bytes into two int64s, inverting the bits so that zero bytes only mean padding."""
    int64_windows = np.ndarray(
        len(data) + 8, "<i8", data + bytes(_KEY_BYTES), strides=(1,)
    )
    masks = np.array([256**size - 1 for size in range(9)], np.uint64).view(np.int64)
    return [
        ~int64_windows[starts + offset] & masks.take(lengths - offset, mode="clip")
        for offset in (0, 8)
    ]


def broadcast_encoder(spark: SparkSession, tokenizer_path: str) -> WorkerCache:
    """Return a per-worker `Encoder` cache. The file is read on the driver, so executors do not need a copy."""
    return WorkerCache(spark, Path(tokenizer_path).read_text(encoding="utf-8"), Encoder)


def ids_to_binary(token_ids: np.ndarray, token_counts: np.ndarray) -> pa.Array:
    """Convert concatenated token id sequences to a binary column with one value per sequence."""
    offsets = pa.array(sizes_to_offsets(token_counts) * ID_TYPE.itemsize, pa.int32())
    data = pa.py_buffer(np.ascontiguousarray(token_ids, ID_TYPE))
    return pa.Array.from_buffers(
        pa.binary(), len(token_counts), [None, offsets.buffers()[1], data]
    )
