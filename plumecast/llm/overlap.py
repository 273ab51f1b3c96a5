"""Detect a benchmark item in a text by word overlap. The result depends only on the text, item and settings."""

import math
from collections import defaultdict, deque
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate
from typing import NamedTuple

import numpy as np

LEAK_KINDS = ("verbatim", "question_and_answer", "excerpt")


@dataclass(frozen=True)
class LeakSettings:
    """Thresholds for detecting leaked benchmark items. A match is classified by the first rule that applies:

    - `verbatim`: the whole item appears contiguously. Items shorter than `min_words` words only match this way.
    - `question_and_answer`: within a window of `spread` times the item's length, shared n-grams of `ngram` words
      cover at least `min_overlap` of both the question and the answer.
    - `excerpt`: at least `min_run` consecutive words of the item appear.

    Passages start every `stride` words and are 2 * `stride` words long. `stride` and the BM25 parameters `k1` and
    `b` affect how many false candidates are retrieved, but never the final matches.
    """

    ngram: int = 4
    min_overlap: float = 0.6
    spread: float = 2.0
    min_run: int = 13
    min_words: int = 8
    stride: int = 64
    k1: float = 1.2
    b: float = 0.75

    def __post_init__(self) -> None:
        if not 2 <= self.ngram <= self.min_words <= self.min_run:
            raise ValueError(
                "ngram, min_words and min_run must rise in this order, from 2"
            )
        if not 0 < self.min_overlap <= 1 <= min(self.spread, self.stride):
            raise ValueError(
                "min_overlap must be a positive share, and spread and stride at least 1"
            )

    def window(self, item_len: int) -> int:
        return math.ceil(self.spread * item_len)


class MatchEvidence(NamedTuple):
    """A match's kind, its question and answer coverage ratios, and the length of its longest common word run."""

    kind: str
    question_overlap: float
    answer_overlap: float
    longest_run: int


def verify_match(
    text: list[int], item: list[int], question_len: int, settings: LeakSettings
) -> MatchEvidence | None:
    """Return the best match (first on ties) or None. Inputs are word ids, and `item[:question_len]` is the question."""
    start, run_len = _longest_common_run(text, item)
    if run_len == len(item):
        return MatchEvidence("verbatim", 1.0, 1.0, run_len)
    if len(item) < settings.min_words or run_len < settings.ngram:
        return None
    ratios, window = max(
        _iter_window_coverage(text, item, question_len, settings),
        key=lambda entry: sorted(entry[0]),
    )
    if min(ratios) >= settings.min_overlap:
        return MatchEvidence(
            "question_and_answer", *ratios, _longest_common_run(text[window], item)[1]
        )
    if run_len >= settings.min_run:
        return MatchEvidence(
            "excerpt",
            *_coverage_ratios(
                np.isin(range(len(item)), range(start, start + run_len)), question_len
            ),
            run_len,
        )
    return None


def _longest_common_run(text: list[int], item: list[int]) -> tuple[int, int]:
    """Return the start index in `item` and the length of the longest run of words that also occurs in `text`."""
    text_str, item_str = (
        "".join(f" {word}" for word in words) + " " for words in (text, item)
    )
    if item_str in text_str:
        return 0, len(item)
    offsets = list(accumulate((len(f" {word}") for word in item), initial=0))
    best_start = best_len = 0
    for start in range(len(item)):
        while (
            start + best_len < len(item)
            and item_str[offsets[start] : offsets[start + best_len + 1] + 1] in text_str
        ):
            best_start, best_len = start, best_len + 1
    return best_start, best_len


def _iter_window_coverage(
    text: list[int], item: list[int], question_len: int, settings: LeakSettings
) -> Iterator[tuple[tuple[float, float], slice]]:
    """Yield the coverage ratios and slice of each sliding window that ends in a shared n-gram."""
    size = settings.ngram
    ngram_positions = defaultdict(list)
    for pos, ngram in enumerate(_ngrams(item, size)):
        ngram_positions[ngram] += range(pos, pos + size)
    coverage_counts = np.zeros(len(item), np.int64)
    window_ngrams = deque()
    for pos, ngram in enumerate(_ngrams(text, size)):
        if ngram in ngram_positions:
            window = slice(max(pos + size - settings.window(len(item)), 0), pos + size)
            window_ngrams.append((pos, ngram))
            coverage_counts[ngram_positions[ngram]] += 1
            while window_ngrams[0][0] < window.start:
                coverage_counts[ngram_positions[window_ngrams.popleft()[1]]] -= 1
            yield _coverage_ratios(coverage_counts > 0, question_len), window


def _ngrams(words: list[int], size: int) -> Iterator[tuple[int, ...]]:
    return zip(*(words[shift:] for shift in range(size)))


def _coverage_ratios(covered: np.ndarray, question_len: int) -> tuple[float, float]:
    """Return the covered fractions of the question and the answer. An empty part counts as fully covered."""
    parts = covered[:question_len], covered[question_len:]
    return tuple(
        np.count_nonzero(part) / len(part) if len(part) else 1.0 for part in parts
    )
