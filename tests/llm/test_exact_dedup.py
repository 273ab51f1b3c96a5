import hashlib
import re
from collections import defaultdict

import duckdb
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from plumecast.llm import jobs, sql
from plumecast.llm.bloom import split_by_bloom_filter
from plumecast.llm.corpus import read_table
from plumecast.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    make_corpus,
    sort_rows,
    generate_text,
    write_corpus,
)


def run_dedup_sql(documents):
    with duckdb.connect() as connection:
        return (
            connection.register("documents", documents.toArrow())
            .sql(sql.EXACT_DUPLICATES)
            .to_arrow_table()
        )


def test_job_matches_reference_sql_without_python_udfs(
    spark, sample_dir, capsys, monkeypatch
):
    dataframe_cls = type(spark.range(0))
    monkeypatch.setattr(
        dataframe_cls,
        "checkpoint",
        lambda df, checkpoint=dataframe_cls.checkpoint: df.explain() or checkpoint(df),
    )
    result = jobs.exact_duplicates(spark, sample_dir)
    assert_same_rows(
        result.toArrow(), run_dedup_sql(read_table(spark, sample_dir, "documents"))
    )
    result.explain()
    plans = capsys.readouterr().out
    assert "sha2" in plans and not re.search("Python|Arrow|Pandas", plans)


def test_job_matches_grouping_by_normalized_text(spark, tmp_path):
    duplicates = [
        (100 + n, generate_text(n % 7 * (n % 3), 9).replace(" ", " " * (n % 4)))
        for n in range(300)
    ]
    rows = [
        *EDGE_CASE_ROWS,
        *duplicates,
        (20, LONG_TEXT),
        (21, f"{LONG_TEXT} "),
        (22, f"{LONG_TEXT}."),
    ]
    groups = defaultdict(list)
    for doc_id, text in {
        (doc_id, text or "") for doc_id, text in rows if doc_id is not None
    }:
        groups[re.sub(r"[\x20\x09-\x0D]", "", text)].append((-len(text), doc_id))
    expected = [
        (
            member[1],
            min(group)[1],
            len(group),
            member == min(group),
            hashlib.sha256(content.encode()).hexdigest(),
        )
        for content, group in groups.items()
        for member in group
    ]
    assert sort_rows(
        jobs.exact_duplicates(spark, write_corpus(tmp_path, rows)).collect()
    ) == sort_rows(expected)


def test_compares_content_when_full_digests_collide(spark, monkeypatch):
    monkeypatch.setattr(F, "sha2", lambda content, bits: lit("00"))
    duplicates = find_exact_duplicates(
        make_corpus(spark, list(enumerate(["a", "b", "a ", "c", "b"])))
    )
    assert sorted(duplicates.select("doc_id", "keep_id").collect()) == list(
        enumerate([2, 1, 2, 3, 1])
    )


def test_distinguishes_texts_when_all_hashes_collide(odd_corpus):
    result = find_exact_duplicates(odd_corpus, hash_bytes=0).drop("version").toArrow()
    assert_same_rows(result, run_dedup_sql(odd_corpus))
    groups = {
        row["doc_id"]: (row["keep_id"], row["group_size"]) for row in result.to_pylist()
    }
    assert groups[7] == groups[3] == (12, 3)
    assert groups[2] == groups[9] == (1, 3)


def test_keeps_one_row_per_group_and_preserves_columns(odd_corpus, any_broadcast_limit):
    deduplicated = drop_exact_duplicates(odd_corpus)
    rows = deduplicated.collect()
    assert deduplicated.columns == odd_corpus.columns and {
        value for row in rows for value in row[2:]
    } == {"clash"}
    assert sort_rows(row[:2] for row in rows) == sort_rows(
        {row for row in EDGE_CASE_ROWS if row[0] not in (7, 3, 2, 9)}
    )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    df = spark.range(20_000).selectExpr("nullif(id, 0) AS id")
    splits = split_by_bloom_filter(df, df.where("id % 10 = 0 OR id IS NULL"), "id")
    candidate_ids, rejected_ids = (
        {row.id for row in split.collect()} for split in splits
    )
    assert {None, *range(10, 20_000, 10)} <= candidate_ids and len(candidate_ids) < 2300
    assert (
        len(candidate_ids) + len(rejected_ids)
        == len(candidate_ids | rejected_ids)
        == 20_000
    )
