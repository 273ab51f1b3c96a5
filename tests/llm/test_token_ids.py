import io
import random
import struct
import zlib
from bisect import bisect_right
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from plumecast.llm import jobs, range_coder, token_store
from plumecast.llm.tokenizing import Encoder, tokenizer_file
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    sort_rows,
    generate_text,
    write_corpus,
)


@pytest.mark.parametrize("name", [jobs.WORD_TOKENIZER, "byte_bpe_50k.json"])
def test_encoder_matches_reference_tokenizer_when_cache_overflows(name):
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    encoder = Encoder(tokenizer.to_str(), cached_words=50)
    fragments = [*"abZé1.,'^!  \n\u0301", "'s", "<|endoftext|>"]
    random_texts = [
        "".join(random.Random(seed).choices(fragments, k=seed % 40))
        for seed in range(400)
    ]
    for texts in (
        [text for _, text in EDGE_CASE_ROWS],
        [generate_text(9, 300)],
        [None],
        [generate_text(9, 300), generate_text(8, 300)],
        random_texts,
    ):
        expected = [
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
            for text in texts
        ]
        ids, lengths = encoder.encode(pa.array(texts, pa.string()), 2)
        assert [
            sequence.tolist() for sequence in np.split(ids, lengths.cumsum()[:-1])
        ] == expected


@pytest.mark.parametrize("count", [0, 1, 2, 511, 513, 40_000])
@pytest.mark.parametrize("vocabulary", [1, 3, range_coder.MAX_VOCABULARY])
def test_range_coder_round_trips(count, vocabulary):
    ids = (np.random.default_rng(count).random(count) ** 6 * vocabulary).astype(
        np.uint32
    )
    assert np.array_equal(range_coder.decode(range_coder.encode(ids)), ids)


def reference_decode_block(block: bytes) -> list[int]:
    """Decode a range-coded block using scalar integer arithmetic, looping over the lanes at each step."""
    count, _, size = struct.unpack_from("<III", block)
    bitmap = "".join(f"{byte:08b}" for byte in zlib.decompress(block[12 : 12 + size]))
    alphabet = [i for i, bit in enumerate(bitmap) if bit == "1"]
    n_lanes = -(-count // 512)
    payload = (
        digit for (digit,) in struct.iter_unpack("<I", block[12 + size + 2 * n_lanes :])
    )
    streams = [
        iter([next(payload) for _ in range(n)])
        for n in struct.unpack_from(f"<{n_lanes}H", block, 12 + size)
    ]
    values = [next(stream) << 32 | next(stream, 0) for stream in streams]
    ranges = [2**64 - 1] * n_lanes

    bits = min(max(len(alphabet).bit_length() + 4, 12), 20)
    symbol_counts = [0] * len(alphabet)
    predictions = {}
    outcome_counts = [[1, 1, 1] for _ in range(32)]
    decoded = [[0, 0] for _ in range(n_lanes)]
    for step in range(-(-count // n_lanes)):
        if step.bit_count() <= 1:
            counts = symbol_counts if step else [1] * len(alphabet)
            base_freqs = [
                1 + n * (2**bits - len(alphabet)) // sum(counts) for n in counts
            ]
            base_freqs[counts.index(max(counts))] += 2**bits - sum(base_freqs)
        prev_predictions, prev_outcome_counts = dict(predictions), [
            list(row) for row in outcome_counts
        ]
        for lane, symbols in enumerate(decoded):
            bigram_hash = (symbols[-2] * 0x9E3779B1 + symbols[-1]) * 0x9E3779B1 % 2**32
            contexts = (1, symbols[-1]), (2, bigram_hash >> 31 - bits)
            (pred1, conf1), (pred2, conf2) = entries = [
                prev_predictions.get(key, (0, 0)) for key in contexts
            ]
            state = 8 * conf1 + 2 * conf2 + (pred1 == pred2)
            weights = [
                n * 1023 // sum(prev_outcome_counts[state])
                for n in prev_outcome_counts[state][1:]
            ]
            freqs = [(1024 - sum(weights)) * freq for freq in base_freqs]
            freqs[pred1] += weights[0] << bits
            freqs[pred2] += weights[1] << bits

            scale = ranges[lane] >> bits + 10
            cum_freqs = [0, *accumulate(freqs)]
            symbol = bisect_right(cum_freqs, values[lane] // scale) - 1
            values[lane], ranges[lane] = (
                values[lane] - cum_freqs[symbol] * scale,
                freqs[symbol] * scale,
            )
            if ranges[lane] < 2**32:
                values[lane], ranges[lane] = (
                    values[lane] << 32 | next(streams[lane], 0),
                    ranges[lane] << 32,
                )

            symbols.append(symbol)
            symbol_counts[symbol] += 1
            outcome_counts[state][2 if symbol == pred2 else symbol == pred1] += 1
            for key, (predicted, confidence) in zip(contexts, entries):
                miss_entry = (predicted, confidence - 1) if confidence else (symbol, 0)
                predictions[key] = (
                    (predicted, min(confidence + 1, 3))
                    if predicted == symbol
                    else miss_entry
                )
    return [alphabet[symbol] for symbols in decoded for symbol in symbols[2:]][:count]


@pytest.mark.parametrize("count", [1, 513, 9000])
def test_reference_decoder_reads_encoded_blocks(count):
    ids = (np.random.default_rng(count).random(count) ** 4 * 40).astype(np.uint32) * 7
    assert reference_decode_block(range_coder.encode(ids)) == ids.tolist()


def test_block_format_is_backward_compatible():
    block = bytes.fromhex(
        "4c0400004ed8ced90f000000789c3bc0000206609207000b2900fd02000300030027000ac3e91ce171fdf171d390e95112ffea55"
        "9000f3eee55b744f7488ad4b52"
    )
    assert range_coder.decode(block).tolist() == [
        n % 3 * 50 + (n % 97 == 0) for n in range(1100)
    ]


def test_each_context_order_improves_compression():
    def bits_per_id(ids) -> float:
        return (
            8 * len(range_coder.encode(np.array(ids, np.uint32).ravel())) / np.size(ids)
        )

    first, second = np.random.default_rng(0).integers(0, 16, (2, 30_000))
    assert bits_per_id(first * 3000) < 4.3
    assert bits_per_id(np.column_stack([first, first + 16])) < 3
    assert (
        bits_per_id(np.column_stack([first, second + 16, (first + second) % 16 + 32]))
        < 4.3
    )


def test_range_coder_rejects_out_of_range_ids():
    with pytest.raises(ValueError, match="below"):
        range_coder.encode(np.array([range_coder.MAX_VOCABULARY]))


def test_read_blocks_detects_corruption_and_truncation():
    block = token_store.encode_block(
        pa.array([4, None]), np.array([3, 1]), np.array([9, 9, 2, 2], np.uint32)
    )
    # The blocks below are corrupted on purpose.
    bit_flipped = [
        block[:i] + bytes([block[i] ^ 1]) + block[i + 1 :] + block
        for i in range(len(block))
    ]
    for corrupted in bit_flipped + [block[:i] for i in range(1, len(block))]:
        with pytest.raises(ValueError, match="damaged"):
            list(token_store.read_blocks(io.BytesIO(corrupted)))


def test_multi_block_store_returns_all_ids_in_order(
    odd_corpus, folder, word_tokenizer, library_ids
):
    shards = token_store.write_tokens(
        odd_corpus, folder, word_tokenizer, 2, block_text_bytes=100
    )
    assert shards.count() > 1
    expected = [
        (doc_id, [*library_ids(text), 2]) for doc_id, text in sort_rows(EDGE_CASE_ROWS)
    ]
    rows = sorted(token_store.read_tokens(folder).collect(), key=lambda row: row.start)
    assert [
        (row.doc_id, np.frombuffer(row.ids, "<u4").tolist()) for row in rows
    ] == expected
    assert [row.start + row.n_tokens for row in rows] == list(
        accumulate(len(ids) for _, ids in expected)
    )


def test_store_token_ids_reports_offsets_and_checksums(spark, tmp_path, library_ids):
    df = jobs.store_token_ids(
        spark, write_corpus(tmp_path, [(5, "Hello there"), (9, LONG_TEXT), (1, None)])
    )
    empty, short, long = (
        np.array([*library_ids(text), 2], "<u4")
        for text in (None, "Hello there", LONG_TEXT)
    )
    expected = [
        (1, 0, 1, zlib.crc32(empty)),
        (5, 1, 3, zlib.crc32(short)),
        (9, 4, len(long), zlib.crc32(long)),
    ]
    assert sort_rows(df.collect()) == expected


def test_unset_tokenizer_dir_raises_descriptive_error(monkeypatch):
    monkeypatch.delenv("TOKENIZER_DIR")
    with pytest.raises(ValueError, match="set TOKENIZER_DIR"):
        tokenizer_file(jobs.WORD_TOKENIZER)
