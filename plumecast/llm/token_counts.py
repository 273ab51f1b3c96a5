"""Compute exact token counts for a SentencePiece BPE model without materializing the tokens."""

import sys
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from sentencepiece import SentencePieceProcessor

from plumecast.llm.batches import WorkerCache, sizes_to_offsets, ranges, make_text_udf
from plumecast.llm.transducer import (
    END,
    PLAIN_SYMBOLS,
    Transducer,
    merge_rules,
    prefix_counts,
)

_PROBE_PIECES = 500


def compile_model(model: bytes) -> dict:
    """Extract a model's merge rules and characters as keyword arguments for `TokenCounter`.

    Raises ValueError unless it is a BPE model with byte fallback that the extracted rules reproduce.
    """
    processor = SentencePieceProcessor(model_proto=model)
    special_checks = (
        processor.is_byte,
        processor.is_control,
        processor.is_unknown,
        processor.is_unused,
    )
    piece_ids = [
        i
        for i in range(processor.vocab_size())
        if not any(is_special(i) for is_special in special_checks)
    ]
    ranks = {processor.id_to_piece(i): -processor.get_score(i) for i in piece_ids}
    rules = merge_rules(ranks)
    alphabet = "".join(
        sorted({character for left, right in rules for character in left + right})
    )
    characters = "".join(piece for piece in ranks if len(piece) == 1)
    compiled = {
        "model": model,
        "rules": rules,
        "alphabet": alphabet,
        "characters": characters,
    }

    # User-defined symbols get the lowest ids, so this probe covers them too.
    probe = (
        "".join(
            map(
                processor.id_to_piece, range(min(_PROBE_PIECES, processor.vocab_size()))
            )
        )
        + "\U0010fffd"
    )
    if TokenCounter(**compiled).count(pa.array([probe]))[0].as_py() != len(
        processor.encode(probe)
    ):
        raise ValueError(
            "only byte-pair models with byte fallback and without user-defined symbols can be compiled"
        )
    return compiled


class TokenCounter:
    """Splits texts into chunks, runs the transducer on all chunks in parallel, and prefix-scans their state maps.

    One very long text therefore takes no more steps than many short ones. SentencePiece is used only to normalize.
    """

    def __init__(
        self,
        model: bytes,
        rules: dict,
        alphabet: str,
        characters: str,
        chunk_size: int = 128,
    ):
        self._normalize = SentencePieceProcessor(model_proto=model).normalize
        self._transducer = Transducer(rules, alphabet)
        self._chunk_size = chunk_size
        # Byte fallback: an out-of-vocabulary character produces one token per UTF-8 byte.
        utf8_range_sizes = np.diff([0, 0x80, 0x800, 0x10000, sys.maxunicode + 1])
        self._symbols = np.arange(1, 5, dtype=np.uint16).repeat(utf8_range_sizes)
        self._symbols[[ord(character) for character in characters]] = 1
        self._symbols[[ord(character) for character in alphabet]] = (
            PLAIN_SYMBOLS + np.arange(len(alphabet))
        )

    def count(self, texts: pa.Array) -> pa.Array:
        normalized = [self._normalize(text) for text in texts.to_pylist()]
        lengths = np.array([len(text) for text in normalized])
        # Each text's last chunk is padded with at least one END, which resets the transducer to its start state.
        chunk_offsets = sizes_to_offsets(lengths // self._chunk_size + 1)
        symbols = np.full(chunk_offsets[-1] * self._chunk_size, END, np.uint16)
        code_points = np.frombuffer("".join(normalized).encode("utf-32-le"), "<u4")
        symbols[ranges(chunk_offsets[:-1] * self._chunk_size, lengths)] = (
            self._symbols.take(code_points)
        )
        cumulative_counts = prefix_counts(
            *self._transducer.state_maps(symbols.reshape(-1, self._chunk_size))
        )
        return pa.array(np.diff(cumulative_counts[chunk_offsets[1:] - 1], prepend=0))


def with_token_counts(
    documents: DataFrame, model_path: str, column: str = "n_tokens"
) -> DataFrame:
    """Add `column` with the number of tokens SentencePiece would produce for each row's full `text`.

    BOS and EOS tokens are excluded, so a null or empty text counts as 0. Rows are counted independently of their
    id, and an existing column of that name is replaced. Empty input produces empty output. No shuffle is required,
    and executors do not need the model file.
    """
    compiled = compile_model(Path(model_path).read_bytes())
    counter = WorkerCache(
        documents.sparkSession, compiled, lambda kwargs: TokenCounter(**kwargs)
    )
    return documents.withColumn(
        column,
        make_text_udf(lambda texts: counter.get().count(texts), "long")(col("text")),
    )
