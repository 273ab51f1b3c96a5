"""Format-preserving pseudonymization of PII in text, using only DataFrame functions.

A value that passes validation for its PII kind is replaced by another valid value in the same format. The replacement
depends only on the secret and the value, not on its separators, so equal values stay linked across documents.

PII kinds are applied in order of confidence, each only to the text segments that no earlier kind has matched. For
example, a phone number ends where a valid card number begins. Running time is linear in the length of the text.
"""

import hashlib
import hmac
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_join,
    char,
    coalesce,
    col,
    concat,
    flatten,
    get,
    length,
    lit,
    regexp_extract_all,
    sequence,
    size,
    split,
    struct,
    substr,
    transform,
    when,
)

from plumecast.execution import evaluate_once
from plumecast.functions.arrays import let
from plumecast.llm.feistel import permute
from plumecast.llm.value_formats import PII_KINDS, Cipher

# A candidate must not be part of a longer word or dotted number; only a time of day may directly follow it.
_BEFORE = r"(?<![\p{L}\p{N}_])(?<!\d\.)"
_AFTER = r"(?:(?![\p{L}\p{N}_]|\.\d)|(?=T\d\d:))"
# Letters encoding overlap counts 0 to 8. No value is long enough for more candidates of its kind to start inside it.
_OVERLAPS = "abcdefghi"


def _piece(text: Column, kind: str | None = None) -> Column:
    return struct(text.alias("text"), lit(kind).cast("string").alias("kind"))


def _select_non_overlapping(
    values: Column, pseudonyms: Column, lengths: Column
) -> Column:
    """Return the indices of the valid candidates that overlap no earlier selected one, given their chunk `lengths`.

    A fold would copy its growing accumulator at every step. Instead, a regular expression scans a string that lists
    each candidate's index and a letter encoding how many later candidates start inside it.
    """

    def encode_candidate(pseudonym: Column, index: Column) -> Column:
        def count_overlaps(acc: Column, offset: Column) -> Column:
            remaining = acc["left"] - get(lengths, index + offset)
            return struct(
                remaining.alias("left"),
                when(remaining > 0, offset).otherwise(acc["inside"]).alias("inside"),
            )

        initial = struct(length(values[index]).alias("left"), lit(0).alias("inside"))
        overlaps = aggregate(
            sequence(lit(1), lit(len(_OVERLAPS) - 1)), initial, count_overlaps
        )["inside"]
        return concat(
            index.cast("string"),
            when(pseudonym.isNull(), "-").otherwise(char(overlaps + ord("a"))),
        )

    skip_pattern = "|".join(
        rf"{letter}(?:\d++\D){{{count}}}" for count, letter in enumerate(_OVERLAPS)
    )
    encoded = array_join(transform(pseudonyms, encode_candidate), "")
    return regexp_extract_all(encoded, lit(rf"(\d++)(?:{skip_pattern})"), 1).cast(
        "array<int>"
    )


def _pseudonymize_kind(text: Column, kind: str, cipher: Cipher) -> Column:
    """Split a text into segments: the pseudonymized values of one PII kind and the unchanged text around them."""
    start_pattern = f"(?=({PII_KINDS[kind].pattern}){_AFTER}){_BEFORE}"

    def build_segments(values: Column, chunks: Column, pseudonyms: Column) -> Column:
        """Build segments from chunks, where chunk n + 1 runs from the start of candidate n to the start of the next."""

        def join_chunks(first: Column, last: Column, skip_chars: Column) -> Column:
            chunk_slice = transform(
                sequence(first, coalesce(last, size(values))), lambda i: chunks[i]
            )
            return _piece(substr(array_join(chunk_slice, ""), skip_chars + 1))

        def assemble(selected: Column) -> Column:
            def replace_match(index: Column, position: Column) -> Column:
                suffix = join_chunks(
                    index + 1, get(selected, position + 1), length(values[index])
                )
                return array(_piece(pseudonyms[index], kind), suffix)

            prefix = join_chunks(lit(0), get(selected, 0), lit(1))
            return concat(array(prefix), flatten(transform(selected, replace_match)))

        lengths = transform(chunks, lambda chunk: length(chunk))
        return let(
            let(lengths, partial(_select_non_overlapping, values, pseudonyms)), assemble
        )

    def replace_candidates(values: Column) -> Column:
        # Prepend a space so that a chunk precedes the first candidate even if the text starts with it.
        chunks = split(concat(lit(" "), text), start_pattern)
        pseudonyms = transform(
            values, lambda value: PII_KINDS[kind].replace(value, cipher)
        )
        segments = let(
            array(chunks, pseudonyms),
            lambda pair: build_segments(values, pair[0], pair[1]),
        )
        return when(size(values) > 0, segments).otherwise(array(_piece(text)))

    return let(regexp_extract_all(text, lit(start_pattern), 1), replace_candidates)


def pseudonymize_text(
    text: Column,
    secret: str,
    kinds: tuple[str, ...] = tuple(PII_KINDS),
    *,
    restore: bool = False,
) -> Column:
    """Return a struct of the pseudonymized `text` and the PII kind of each `replaced` value, in order.

    A candidate that fails validation does not suppress other candidates. If two valid candidates of the same kind
    overlap, the earlier one is replaced.

    Keys derived from `secret` appear in the query plan, so protect plans and event logs like the secret itself.
    With `restore`, pseudonyms are mapped back to their original values, although a value that overlaps another
    candidate may be ambiguous and a date may gain leading zeros.
    """
    if not secret or not kinds or set(kinds) - set(PII_KINDS):
        raise ValueError(f"give a secret and some of the kinds {', '.join(PII_KINDS)}")

    def pseudonymize_segment(segment: Column, kind: str) -> Column:
        key = lit(hmac.new(secret.encode(), kind.encode(), hashlib.sha256).hexdigest())
        return _pseudonymize_kind(
            segment["text"], kind, partial(permute, key=key, inverse=restore)
        )

    def apply_kind(segments: Column, current_kind: Column) -> Column:
        def split_segment(segment: Column) -> Column:
            passthrough = when(segment["kind"].isNotNull(), array(segment))
            return reduce(
                lambda cases, kind: cases.when(
                    current_kind == kind, pseudonymize_segment(segment, kind)
                ),
                kinds,
                passthrough,
            )

        return flatten(transform(segments, split_segment))

    def build_result(new_text: Column, replaced: Column) -> Column:
        return struct(new_text.alias("text"), replaced.alias("replaced"))

    segments = aggregate(
        lit([kind for kind in PII_KINDS if kind in kinds]),
        array(_piece(text)),
        apply_kind,
    )
    rewritten = let(
        segments,
        lambda final: build_result(
            array_join(final["text"], ""), array_compact(final["kind"])
        ),
    )
    return when(text.rlike("[0-9@]"), rewritten).otherwise(
        build_result(text, array().cast("array<string>"))
    )


def pseudonymize(
    documents: DataFrame,
    secret: str,
    kinds: tuple[str, ...] = tuple(PII_KINDS),
    *,
    restore: bool = False,
) -> DataFrame:
    """Pseudonymize the full `text` of every row and list the PII kinds of the replaced values in `replaced`.

    The rest of the text is unchanged, and a null text stays null. Rows are processed independently, without a
    shuffle. Other columns are kept, but an existing `replaced` column is overwritten. Empty input gives empty output.
    """
    rewritten = evaluate_once(
        documents,
        "replaced",
        pseudonymize_text(col("text"), secret, kinds, restore=restore),
    )
    return rewritten.withColumns(
        {"text": col("replaced.text"), "replaced": col("replaced.replaced")}
    )
