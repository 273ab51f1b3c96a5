import math
import random
from collections import Counter
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from plumecast.llm import jobs
from plumecast.llm.decontamination import drop_leaks, find_leaks
from plumecast.llm.wand import BlockMaxIndex
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    make_corpus,
    sort_rows,
    generate_text,
)


@pytest.mark.parametrize("block_size", [1, 4, 1000])
@pytest.mark.parametrize("threshold", [1, 60, 250, 10**6])
def test_block_max_search_matches_exhaustive_scoring(block_size, threshold):
    rng = np.random.default_rng(block_size)
    impacts = (rng.random((30, 200)) < rng.random((30, 1)) ** 2) * rng.geometric(
        0.05, (30, 200)
    )
    impacts[:, 0] += 1
    query_terms = rng.random((40, 30)) < 0.3
    index = BlockMaxIndex(*np.nonzero(impacts), impacts[impacts > 0], block_size)
    scores = query_terms @ impacts
    expected = [
        (*pair, scores[*pair]) for pair in np.argwhere(scores >= threshold).tolist()
    ]
    assert (
        sort_rows(index.search(*np.nonzero(query_terms), threshold).tolist())
        == expected
    )


def relative_bm25(passage: str, item: str, items: list[str]) -> float:
    term_counts = [Counter(pairwise(text.split())) for text in items]
    item_tf = term_counts[items.index(item)]
    mean_length = np.mean([counts.total() for counts in term_counts])

    def score_term(term: tuple) -> float:
        doc_freq = sum(term in counts for counts in term_counts)
        idf = math.log(1 + (len(items) - doc_freq + 0.5) / (doc_freq + 0.5))
        return (
            idf
            * item_tf[term]
            * 2.2
            / (item_tf[term] + 1.2 * (0.25 + 0.75 * item_tf.total() / mean_length))
        )

    return sum(map(score_term, item_tf.keys() & set(pairwise(passage.split())))) / sum(
        map(score_term, item_tf)
    )


def test_detects_leaks_at_any_offset_and_verifies_question_and_answer(spark):
    questions = [generate_text(100 + n, 12) for n in range(6)]
    answers = [generate_text(200 + n, 12) for n in range(6)]
    items = [f"{question} {answer}" for question, answer in zip(questions, answers)]
    benchmark = {
        "item_id": [0, 1, 2, 3, 4, None, 0, 7, 8],
        "question": [*questions, questions[0], None, "one two"],
        "answer": [*answers, answers[0], None, "three"],
    }
    edited = " ".join(
        "changed" if i % 9 == 4 else word for i, word in enumerate(items[2].split())
    )
    shifted_rows = [
        (
            1000 + shift,
            f"{generate_text(shift, shift)} {items[0]} {generate_text(7, shift % 3)}",
        )
        for shift in range(140)
    ]
    injected_rows = [
        (20, f"“{items[1].upper().replace(' ', ',\n')}”"),
        (21, edited),
        (22, questions[3]),
        (23, " ".join(reversed(items[3].split()))),
        (24, questions[4]),
        (25, answers[4]),
        (None, items[5]),
    ]
    documents = make_corpus(spark, EDGE_CASE_ROWS + shifted_rows + injected_rows)
    leaks = find_leaks(
        documents, spark.createDataFrame(pa.table(benchmark)), shard_words=80
    ).collect()

    short_item_matches = [(1, 8), (1, 8), (2, 8), (9, 8)]
    expected = [
        (20, 1),
        (21, 2),
        (None, None),
        *short_item_matches,
        *((doc_id, 0) for doc_id, _ in shifted_rows),
    ]
    assert sort_rows((leak.doc_id, leak.item_id) for leak in leaks) == sort_rows(
        expected
    )
    assert {leak[3:] for leak in leaks if leak.doc_id != 21} == {
        (1.0, 1.0, 1.0, n, "verbatim") for n in (3, 24)
    }
    (partial_leak,) = [leak for leak in leaks if leak.doc_id == 21]
    assert partial_leak.kind == "question_and_answer"
    assert partial_leak[3:7] == pytest.approx(
        (relative_bm25(edited, items[2], items), 11 / 12, 9 / 12, 8)
    )


def test_job_matches_substring_search(spark, sample_dir):
    def read_normalized_texts(table_name: str) -> dict:
        pdf = pd.read_parquet(f"{sample_dir}/{table_name}.parquet")
        return dict(
            zip(
                pdf.iloc[:, 0],
                pdf["text"].str.lower().str.findall(r"[^\W_]+").str.join(" "),
            )
        )

    items = read_normalized_texts("benchmark")
    expected = [
        (doc_id, item_id)
        for doc_id, text in read_normalized_texts("documents").items()
        for item_id in items
        if items[item_id] in text
    ]
    assert (
        expected
        and sort_rows(
            row[:2] for row in jobs.benchmark_leaks(spark, sample_dir).collect()
        )
        == expected
    )


def classify_contamination(text: list[str], item: list[str]) -> str | None:
    """Return the leak kind, if any, by checking every n-gram and window of `text` with the default settings."""

    def get_ngrams(words: list[str], size: int) -> list[tuple]:
        return list(zip(*(words[shift:] for shift in range(size))))

    if f" {' '.join(item)} " in f" {' '.join(text)} ":
        return "verbatim"
    text_ngrams = get_ngrams(text, 4)
    item_ngrams = get_ngrams(item, 4)
    question_length = math.ceil(len(item) / 2)
    if len(item) < 8 or not set(text_ngrams) & set(item_ngrams):
        return None
    for start in range(len(text_ngrams)):
        window = set(text_ngrams[start : start + 2 * len(item) - 3])
        covered = (
            np.convolve([ngram in window for ngram in item_ngrams], np.ones(4)) > 0
        )
        if (
            min(covered[:question_length].mean(), covered[question_length:].mean())
            >= 0.6
        ):
            return "question_and_answer"
    return "excerpt" if set(get_ngrams(text, 13)) & set(get_ngrams(item, 13)) else None


def apply_random_edits(item: list[str], rate: float, rng: random.Random) -> list[str]:
    """Apply a random substitution, deletion or insertion to a fraction `rate` of the words."""
    positions = rng.sample(range(len(item)), round(rate * len(item)))
    edits = [
        rng.choice([["new"], [], [word, "new"]]) if i in positions else [word]
        for i, word in enumerate(item)
    ]
    return [word for edit in edits for word in edit]


def search(spark, texts: list[list[str]], items: list[list[str]], **options) -> dict:
    documents, benchmark = (
        make_corpus(spark, list(enumerate(map(" ".join, table))))
        for table in (texts, items)
    )
    leaks = find_leaks(
        documents, benchmark.withColumnRenamed("doc_id", "item_id"), **options
    ).collect()
    return {(leak.doc_id, leak.item_id): leak.kind for leak in leaks}


def test_retrieval_matches_brute_force_verification(spark):
    rng = random.Random(0)
    items = [
        generate_text(500 + size, size).split()
        for size in (1, 2, 3, 7, 8, 9, 12, 13, 20, 33, 34, 60, 130, 300)
    ]
    items += [["ka"] * 15, items[9][:20] + items[8]]
    texts = []
    for i in range(320):
        item = items[i % len(items)]
        edited = apply_random_edits(item, rng.choice([0, 0.05, 0.1, 0.2, 0.3]), rng)
        offset = rng.randrange(len(item))
        filler = generate_text(i, rng.randrange(3 * len(item))).split()
        edited = rng.choice(
            [
                edited,
                edited,
                edited[offset : offset + rng.randint(11, 15)],
                edited[:offset] + filler + edited[offset:],
            ]
        )
        texts.append(
            generate_text(1000 + i, rng.randrange(200)).split()
            + edited
            + generate_text(-i, i % 5).split()
        )

    labels = {
        (doc_id, item_id): classify_contamination(text, item)
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(items)
    }
    expected = {pair: kind for pair, kind in labels.items() if kind}
    assert (
        min(Counter(expected.values()).values()) > 20
        and len(set(expected.values())) == 3
    )
    assert search(spark, texts, items, shard_words=150, shards_per_pass=3) == expected


def test_recall_is_at_least_90_percent_at_10_percent_edit_rate(spark, record_property):
    rng = random.Random(1)
    items = [generate_text(i, 15 + i % 45).split() for i in range(450)]
    leaks = search(
        spark,
        [
            generate_text(-1, 50).split() + apply_random_edits(item, 0.1, rng)
            for item in items
        ],
        items,
    )
    recall = sum((i, i) in leaks for i in range(450)) / 450
    record_property("recall", recall)
    assert recall >= 0.9


def test_benchmark_items_are_classified_independently(spark):
    item = generate_text(1, 24).split()
    long_item = generate_text(2, 1000).split()
    short_item = ["Who wrote Quuxland?", "Zebulon"]
    split_item = item[:12] + generate_text(3, 700).split() + item[12:]
    texts = [split_item, [LONG_TEXT, *short_item], ["see", *long_item[400:455]]]
    assert search(spark, texts, [item, short_item]) == {(1, 1): "verbatim"}
    assert search(spark, texts, [item, short_item, long_item]) == {
        (1, 1): "verbatim",
        (2, 2): "excerpt",
    }


def test_drops_only_selected_leak_kinds(spark):
    item = generate_text(1, 60)
    documents = make_corpus(spark, [(1, item), (2, " ".join(item.split()[:14]))])
    benchmark = documents.where("doc_id = 1").withColumnRenamed("doc_id", "item_id")
    assert [
        row.doc_id
        for row in drop_leaks(documents, benchmark, kinds=["verbatim"]).collect()
    ] == [2]
