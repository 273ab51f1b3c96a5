"""Fuzz the JSON and CSV parsers against the standard library, including randomly corrupted JSON."""

import csv
import json
import math
import random

from pyspark.sql.functions import col, transform

from plumecast.functions.documents import parse_json_object, parse_json_object_lenient
from plumecast.functions.text import split_csv_line, csv_unquote

JSON_VALUES = [
    1,
    -2.5,
    1e-7,
    3e20,
    0,
    None,
    "NaN",
    "7",
    "",
    True,
    [],
    [1],
    [[2], "x"],
    {},
    {"b": [5]},
    {"whole": True},
]


def generate_malformed_documents(count):
    rng = random.Random(0)

    def generate_array():
        return [
            rng.choice(JSON_VALUES[: rng.choice([5, 5, 5, None])])
            for _ in range(rng.randrange(4))
        ]

    for _ in range(count):
        fields = [
            ("a", [generate_array() for _ in range(rng.randrange(3))]),
            ("b", generate_array()),
            ("other", generate_array()),
        ]
        fields = [
            (key, rng.choice([value] * 6 + [rng.choice(JSON_VALUES)]))
            for key, value in rng.sample(fields, 3)
        ]
        text = json.dumps(dict(fields))
        offset = rng.randrange(len(text))
        yield rng.choice(
            [text] * 4
            + [text[:offset], text[:offset] + text[offset + 1 :], text + text[offset:]]
        )


def load(text):
    try:
        document = json.loads(text)
    except ValueError:
        return None
    return document if isinstance(document, dict) else None


def numbers(value, depth):
    """Coerce a value to nested float lists of the given depth, with None for wrong types and non-finite numbers."""
    if depth:
        return (
            [numbers(element, depth - 1) for element in value]
            if isinstance(value, list)
            else None
        )
    return (
        float(value) if type(value) in (int, float) and math.isfinite(value) else None
    )


def test_json_parsers_match_stdlib(spark):
    schema = "a array<array<double>>, b array<double>"
    text_col = col("text")
    documents_df = spark.createDataFrame(
        [(document,) for document in generate_malformed_documents(3000)], "text string"
    )
    parsed_df = documents_df.select(
        text_col,
        parse_json_object_lenient(text_col, schema),
        parse_json_object(text_col, schema),
    )
    for text, lenient, strict in parsed_df.collect():
        document = load(text)
        assert (lenient is None, strict is None) == (document is None,) * 2, text
        for key, depth in (("a", 2), ("b", 1)) if document is not None else ():
            expected = numbers(document.get(key), depth)
            assert numbers(lenient[key], depth) == expected, text
            assert numbers(strict[key], depth) == expected or (
                strict[key] is None and "None" in str(expected)
            ), text


def test_csv_parser_matches_stdlib(spark):
    rng = random.Random(0)

    def generate_field():
        text = "".join(rng.choices('ab ,"ü\t', k=rng.randrange(5)))
        return (
            '"' + text.replace('"', '""') + '"'
            if set(text) & set(',"') or rng.random() < 0.2
            else text
        )

    lines = [
        ",".join(generate_field() for _ in range(rng.randrange(2, 6)))
        for _ in range(1000)
    ]
    lines_df = spark.createDataFrame([(line,) for line in lines], "line string")
    rows = lines_df.select(
        transform(split_csv_line(col("line")), csv_unquote)
    ).collect()
    assert [row[0] for row in rows] == list(csv.reader(lines))
