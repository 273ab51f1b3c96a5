import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor

from plumecast.llm import jobs
from plumecast.llm.token_counts import TokenCounter, compile_model, with_token_counts
from plumecast.llm.tokenizing import tokenizer_file
from plumecast.llm.transducer import (
    PLAIN_SYMBOLS,
    Transducer,
    merge_rules,
    prefix_counts,
)
from tests.llm.corpora import LONG_TEXT, EDGE_CASE_ROWS, sort_rows, write_corpus


@pytest.fixture(scope="module")
def compiled():
    return compile_model(Path(tokenizer_file(jobs.PIECE_MODEL)).read_bytes())


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=tokenizer_file(jobs.PIECE_MODEL))


@pytest.mark.parametrize("chunk_size", [5, 128])
def test_counts_match_sentencepiece_across_chunk_boundaries(
    compiled, library, small_dir, chunk_size
):
    rng = random.Random(chunk_size)
    pieces = [library.id_to_piece(i) for i in range(library.vocab_size())]
    texts = [
        *(
            "".join(rng.choices(pieces, k=30)).replace("▁", rng.choice(["", " "]))
            for _ in range(200)
        ),
        *(
            "".join(rng.choices(alphabet, k=400))
            for alphabet in ("ab", "er ", "=-* ", " \r\n", "tion")
        ),
        *(
            prefix + pattern * n
            for prefix in ("", "x")
            for pattern in ("a", " ", "-", "ab")
            for n in (15, 16, 700)
        ),
        *pq.read_table(f"{small_dir}/documents.parquet")["text"].to_pylist()[:60],
    ]
    counts = (
        TokenCounter(**compiled, chunk_size=chunk_size)
        .count(pa.array(texts))
        .to_pylist()
    )
    assert counts == [len(ids) for ids in library.encode(texts, num_threads=1)]


def test_prefix_counts_match_sequential_state_transitions():
    transitions, counts = np.random.default_rng(0).integers(0, 3, (2, 37, 3))
    state, totals = 0, [0]
    for transition, count in zip(transitions, counts):
        totals.append(totals[-1] + count[state])
        state = transition[state]
    assert prefix_counts(transitions, counts).tolist() == totals[1:]


def test_evicted_transition_table_is_recompiled():
    transducer = Transducer(
        merge_rules({"a": 9, "aa": 1, "aaaa": 2}), "a", max_states=1
    )
    for _ in range(2):
        totals = prefix_counts(*transducer.state_maps(np.full((5, 3), PLAIN_SYMBOLS)))
        assert totals.tolist() == [2, 2, 3, 3, 5]


def test_merge_rules_rejects_unsupported_vocabulary():
    with pytest.raises(ValueError, match="outranks"):
        merge_rules({"abc": 1, "ab": 2})


def test_token_counts_job_handles_edge_case_rows(spark, tmp_path, library):
    rows = [*EDGE_CASE_ROWS, (20, LONG_TEXT)]
    counts = [
        (doc_id, len((text or "").encode()), len(library.encode(text or "")))
        for doc_id, text in rows
    ]
    result = jobs.token_counts(spark, write_corpus(tmp_path, rows)).collect()
    assert sort_rows(result) == sort_rows((*row, row[2] > 4096) for row in counts)


def test_with_token_counts_overwrites_existing_column_and_preserves_others(
    odd_corpus, library
):
    counts_df = with_token_counts(
        odd_corpus, tokenizer_file(jobs.PIECE_MODEL), column="count"
    )
    assert counts_df.columns == odd_corpus.columns
    assert all(
        row["count"] == len(library.encode(row.text or ""))
        for row in counts_df.collect()
    )
