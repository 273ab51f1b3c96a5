import itertools
import random
import re
from collections import Counter

import pytest
from pyspark.sql.functions import col, explode, lit, sequence

from plumecast.llm import jobs, sql
from plumecast.llm.spelling import group_variants, word_occurrences
from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_corpus,
    sort_rows,
    ascii_lower,
    generate_text,
    run_sql,
)


def is_one_edit_apart(a: str, b: str) -> bool:
    a, b = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def brute_force_corrections(
    counts: dict, min_length: int = 6, min_count: int = 5, dominance: int = 5
) -> list[tuple]:
    counts = {
        word: n
        for word, n in counts.items()
        if len(word) >= min_length and n >= min_count
    }
    neighbors = {
        word: [other for other in counts if is_one_edit_apart(word, other)]
        for word in counts
    }
    best_neighbors = {
        word: min(others, key=lambda other: (-counts[other], other))
        for word, others in neighbors.items()
        if others
    }
    corrections = {
        word: form
        for word, form in best_neighbors.items()
        if counts[form] >= dominance * counts[word]
    }

    def find_root(word: str) -> str:
        return find_root(corrections[word]) if word in corrections else word

    return sort_rows(
        (
            w,
            corrections.get(w),
            find_root(w),
            n,
            len(neighbors[w]),
            counts.get(corrections.get(w)),
        )
        for w, n in counts.items()
    )


def tokenize(text: str | None) -> list[str]:
    return re.findall("[a-zÀ-ÿ]+", ascii_lower(text))


def make_word_occurrences(spark, counts: dict[str | None, int]):
    words = spark.createDataFrame(counts.items(), "word string, n int")
    return words.withColumn("form", explode(sequence(lit(1), "n")))


@pytest.mark.parametrize("bucket_letters", [2**16, 24])
def test_dense_vocabulary_matches_brute_force(spark, bucket_letters):
    rng = random.Random(0)
    words = [
        "".join(letters)
        for length in range(9)
        for letters in itertools.product("ab", repeat=length)
    ]
    words += [
        "common" + "".join(rng.choices("abcé\0:東🙂", k=rng.randint(2, 3)))
        for _ in range(700)
    ]
    counts = {word: rng.choice([1, 1, 2, 2, 4, 9, 20, 41]) for word in words}
    grouped = group_variants(
        make_word_occurrences(spark, counts | {None: 9}), 0, 1, 2, bucket_letters
    )
    assert sort_rows(grouped.collect()) == brute_force_corrections(counts, 0, 1, 2)


def test_corrections_resolve_transitively_and_break_ties_by_code_point(spark):
    counts = {
        "colour": 625,
        "colours": 125,
        "colourz": 25,
        "colourzz": 5,
        "colouz": 4,
        "color": 9000,
    }
    counts |= {
        "branch": 5,
        "brunch": 25,
        "brànch": 25,
        "simple": 6,
        "sample": 29,
        "smiple": 5,
    }
    rows = {
        row.word: row
        for row in group_variants(make_word_occurrences(spark, counts)).collect()
    }
    assert tuple(rows["colourzz"]) == ("colourzz", "colourz", "colour", 5, 1, 25)
    assert (rows["branch"].form, rows["simple"].form, rows["smiple"].n_near) == (
        "brunch",
        None,
        0,
    )
    assert sort_rows(rows.values()) == brute_force_corrections(counts)


def test_long_words_are_compared_without_truncation(spark):
    long_word = "ab" * 150_000
    counts = {
        long_word: 30,
        long_word[:200_000] + long_word[200_001:]: 5,
        "c" + long_word[1:-1] + "c": 5,
    }
    result = group_variants(make_word_occurrences(spark, counts)).select(
        "n", "n_near", col("root") == long_word
    )
    assert sort_rows(result.collect()) == [(5, 0, False), (5, 1, True), (30, 1, True)]


def test_tokenizes_latin_letters_and_lowercases_only_ascii(spark):
    rows = [
        *EDGE_CASE_ROWS,
        (20, "ÉCOLE École ÿ×ÀĀb a1b_c"),
        (21, generate_text(5, 450_000)),
    ]
    expected = Counter(
        (doc_id, word) for doc_id, text in rows for word in tokenize(text)
    )
    actual = (
        word_occurrences(make_corpus(spark, rows))
        .groupBy("doc_id", "word")
        .count()
        .collect()
    )
    assert {(doc_id, word): n for doc_id, word, n in actual} == expected
    assert expected[20, "École"] == 2


def test_rejects_dominance_that_allows_cycles(spark):
    with pytest.raises(ValueError, match="dominance"):
        group_variants(make_word_occurrences(spark, {"spelling": 5}), dominance=1)


def test_job_matches_reference_sql(spark, sample_dir):
    assert_same_rows(
        jobs.spelling_variants(spark, sample_dir).toArrow(),
        run_sql(sql.SPELLING_VARIANTS, sample_dir),
    )
