"""A positive-unlabelled (PU) quality classifier, trained on trusted and unlabelled documents with no known negatives.

It minimises the non-negative unbiased risk of Kiryo et al. (2017) with Newton's method, where Spark aggregates
the loss over all documents at each step. The risk requires the class prior (the fraction of good documents among
the unlabelled ones), which is found by best-bin estimation (Garg et al., 2021).
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    count,
    count_if,
    floor,
    lit,
    xxhash64,
)

from plumecast.arrow import sum_partitions
from plumecast.execution import materialize, shuffle_join
from plumecast.llm.corpus import (
    DOCUMENT_KEYS,
    select_texts,
    select_versioned_texts,
    exclude_documents,
)
from plumecast.llm.text_features import (
    NUM_FEATURES,
    NUM_SURPRISAL_FEATURES,
    TextFeatures,
)

# With finer bins, noise determines the best bin and the prior is underestimated.
_BINS = 10
_RISK_TOLERANCE = 1e-5
# The last digits of a floating-point sum depend on partitioning and must not affect the scores.
_WEIGHT_DECIMALS = 5
_MIN_SPREAD = 0.03
# These quantiles of the trusted rows lie this many spreads from the center; they are robust to a few wrong labels.
_USUAL_RANGE, _USUAL_SPREADS = (0.025, 0.975), 2.0
# The regularisation target: unusually high surprisal lowers the score unless the corpus shows otherwise.
DEFAULT_WEIGHTS = np.r_[
    np.zeros(1 + NUM_FEATURES - NUM_SURPRISAL_FEATURES),
    np.full(NUM_SURPRISAL_FEATURES, -1.5),
    np.zeros(NUM_FEATURES),
]


def _to_feature_matrix(features: pa.Array | pa.ChunkedArray) -> np.ndarray:
    combined = (
        features.combine_chunks() if isinstance(features, pa.ChunkedArray) else features
    )
    return combined.flatten().to_numpy().reshape(-1, NUM_FEATURES).astype(float)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


@dataclass(frozen=True)
class QualityModel:
    """A logistic regression on how far each feature lies above or below its typical range in trusted text."""

    center: np.ndarray
    spread: np.ndarray
    weights: np.ndarray
    prior: float

    def terms(self, features: np.ndarray) -> np.ndarray:
        scaled = (features - self.center) / self.spread
        excess = np.maximum(np.hstack([scaled, -scaled]) - _USUAL_SPREADS, 0)
        return np.column_stack([np.ones(len(features)), np.log1p(excess)])

    def score(self, features: Column) -> Column:
        """Return the probability that a text with these `TextFeatures` is high quality."""

        def predict(batch: pa.Array) -> pa.Array:
            return pa.array(
                _sigmoid(
                    (self.terms(_to_feature_matrix(batch)) * self.weights).sum(axis=1)
                )
            )

        return arrow_udf(predict, "double")(features)


class _RiskTerms(NamedTuple):
    """The positive-class and negative-class risk at given weights, each packed as in `_negative_class_loss`."""

    of_good: np.ndarray
    of_bad: np.ndarray

    def value(self) -> float:
        return self.of_good[0, 0] + max(self.of_bad[0, 0], 0)

    def newton_step(self, multiplier: float) -> tuple[np.ndarray, float, float]:
        """Return the Newton step, the predicted decrease in risk, and the updated Lagrange `multiplier`.

        The multiplier weights the negative-class risk: 1 while that risk stays positive, 0 while it stays negative,
        and otherwise just large enough for the step to bring it to zero.
        """
        pos_grad = self.of_good[0, 1:]
        neg_grad = self.of_bad[0, 1:]
        inv_hessian = np.linalg.pinv(
            (self.of_good + multiplier * self.of_bad)[1:, 1:], hermitian=True
        )
        unconstrained_neg_risk = self.of_bad[0, 0] - neg_grad @ inv_hessian @ pos_grad
        multiplier = float(
            np.clip(
                unconstrained_neg_risk / (neg_grad @ inv_hessian @ neg_grad or 1), 0, 1
            )
        )
        step = -inv_hessian @ (pos_grad + multiplier * neg_grad)
        predicted_risk = (
            self.of_good[0, 0]
            + pos_grad @ step
            + max(self.of_bad[0, 0] + neg_grad @ step, 0)
        )
        return step, self.value() - predicted_risk, multiplier


def _pack_loss_derivatives(
    value: float, gradient: np.ndarray, hessian: np.ndarray
) -> np.ndarray:
    return np.block([[value, gradient], [gradient[:, None], hessian]])


def _negative_class_loss(terms: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return the summed logistic loss of the rows as negatives, packed as [[value, gradient], [gradient, Hessian]]."""
    logits = terms @ weights
    probs = _sigmoid(logits)
    return _pack_loss_derivatives(
        np.logaddexp(0, logits).sum(),
        probs @ terms,
        terms.T * (probs * (1 - probs)) @ terms,
    )


def _corpus_negative_class_loss(df: DataFrame, model: QualityModel) -> np.ndarray:
    """Sum `_negative_class_loss` over all rows. Each task emits one matrix, and only their sum is collected."""
    dim = len(model.weights) + 1

    def sum_losses(batches: Iterator[list]) -> np.ndarray:
        losses = (
            _negative_class_loss(model.terms(np.array(features)), model.weights)
            for (features,) in batches
        )
        return sum(losses, np.zeros((dim, dim)))

    return sum_partitions(df.select("features"), sum_losses, dim**2).reshape(dim, dim)


def minimise_risk(
    positives: np.ndarray,
    unlabelled: DataFrame,
    prior: float,
    penalty: float,
    initial_weights: np.ndarray | None = None,
) -> QualityModel:
    """Minimise prior * loss(positives as good) + max(0, loss(unlabelled as bad) - prior * loss(positives as bad)).

    A true risk cannot be negative, so a negative second estimate indicates overfitting and is clamped to zero.
    The objective is convex under the logistic loss, so `initial_weights` only save passes over the `features`
    of `unlabelled`. The L2 `penalty` towards `DEFAULT_WEIGHTS` decays with the square root of the number of positives.
    If there are no positives or no unlabelled rows, every score is 0.5.
    """
    weights, num_unlabelled = np.zeros(1 + 2 * NUM_FEATURES), unlabelled.count()
    if not len(positives) or not num_unlabelled:
        return QualityModel(
            np.zeros(NUM_FEATURES), np.ones(NUM_FEATURES), weights, prior
        )
    low, high = np.quantile(positives, _USUAL_RANGE, axis=0)
    model = QualityModel(
        (low + high) / 2,
        np.maximum((high - low) / (2 * _USUAL_SPREADS), _MIN_SPREAD),
        weights,
        prior,
    )
    pos_terms = model.terms(positives)
    ridge = np.eye(len(weights)) * penalty / math.sqrt(len(pos_terms))

    def evaluate_risk(weights: np.ndarray) -> _RiskTerms:
        loss_as_pos, loss_as_neg = (
            prior * _negative_class_loss(terms, weights) / len(pos_terms)
            for terms in (-pos_terms, pos_terms)
        )
        unlabelled_loss = (
            _corpus_negative_class_loss(unlabelled, replace(model, weights=weights))
            / num_unlabelled
        )
        delta = weights - DEFAULT_WEIGHTS
        return _RiskTerms(
            loss_as_pos
            + _pack_loss_derivatives(delta @ ridge @ delta / 2, ridge @ delta, ridge),
            unlabelled_loss - loss_as_neg,
        )

    weights = weights if initial_weights is None else initial_weights
    risk = evaluate_risk(weights)
    step, predicted_decrease, multiplier = risk.newton_step(1.0)
    while predicted_decrease > _RISK_TOLERANCE:
        if (
            trial_risk := evaluate_risk(weights + step)
        ).value() <= risk.value() - predicted_decrease / 100:
            weights, risk = weights + step, trial_risk
            step, predicted_decrease, multiplier = risk.newton_step(multiplier)
        else:
            step = step / 2
            predicted_decrease = predicted_decrease / 2
    return replace(model, weights=weights.round(_WEIGHT_DECIMALS))


def estimate_prior(scored: DataFrame) -> float | None:
    """Estimate the fraction of good documents from `score` and `trusted`; return None if no row is trusted.

    Above a high enough score threshold all documents are good, so the prior is the fraction of all rows above it
    divided by the fraction of trusted rows above it. The chosen threshold minimises that ratio's upper bound.
    """
    bins = scored.groupBy(floor(col("score") * _BINS).alias("bin")).agg(
        count("*"), count_if("trusted")
    )
    counts = (
        np.array(sorted(bins.collect(), reverse=True), float)
        .reshape(-1, 3)[:, 1:]
        .cumsum(axis=0)
    )
    counts = counts[counts[:, 1] > 0]
    if not len(counts):
        return None
    overall_fraction, trusted_fraction = (counts / counts[-1]).T
    margin = sum(math.sqrt(math.log(40) / (2 * total)) for total in counts[-1])
    best_bin = np.argmin((overall_fraction + margin) / trusted_fraction)
    return min(1.0, float(overall_fraction[best_bin] / trusted_fraction[best_bin]))


def fit(features_df: DataFrame, penalty: float = 0.4) -> QualityModel:
    """Fit a model on materialized `features` rows, using all of them, including `trusted` ones, as the unlabelled set.

    The `sampled` documents are the positives. An initial model is trained on half of them, and the prior is
    estimated from the trusted rows in the held-out half.
    """
    is_train = (xxhash64("features") % 2 == 0).alias("is_seen")
    sample = (
        features_df.filter("sampled")
        .select(*DOCUMENT_KEYS, "features", is_train)
        .dropDuplicates(DOCUMENT_KEYS)
    )
    positives = sample.toArrow().sort_by(
        [(name, "ascending") for name in DOCUMENT_KEYS]
    )
    pos_features = _to_feature_matrix(positives["features"])
    initial_model = minimise_risk(
        pos_features[positives["is_seen"].to_numpy()], features_df, 0.5, penalty
    )
    is_holdout = (col("trusted") & ~is_train).alias("trusted")
    prior = estimate_prior(
        features_df.select(
            initial_model.score(col("features")).alias("score"), is_holdout
        )
    )
    return minimise_risk(
        pos_features,
        features_df,
        1.0 if prior is None else prior,
        penalty,
        initial_model.weights,
    )


@dataclass(frozen=True)
class QualityClassifier:
    """A model, its feature extractor, and the `doc_id`, `version` and `features` of its training rows."""

    features: TextFeatures
    model: QualityModel
    described: DataFrame

    @classmethod
    def learn(
        cls,
        documents: DataFrame,
        trusted: DataFrame,
        sample_rows: int = 20_000,
        penalty: float = 0.4,
    ) -> "QualityClassifier":
        """Train on all documents, treating those with a `trusted` id as known positives.

        The n-grams and the positives come from at most `sample_rows` trusted ids, sampled by hash; the unlabelled loss
        and the prior cover every row, including duplicates. Texts are never truncated, null text is treated as empty,
        and a row with a null id is not trusted. Null, duplicate or unknown trusted ids have no effect, and other
        columns are ignored. If there are no documents or none is trusted, every score is 0.5.
        """
        trusted_ids = trusted.select(col("doc_id").cast("long"))
        matched_ids = materialize(
            shuffle_join(
                select_texts(documents).select("doc_id").distinct(),
                trusted_ids,
                ["doc_id"],
                "left_semi",
            )
        )
        sample = broadcast(
            materialize(_bottom_k_sample(matched_ids, sample_rows)).withColumn(
                "sampled", lit(True)
            )
        )
        extractor = TextFeatures(select_texts(documents).join(sample, "doc_id"))
        features_df = select_versioned_texts(documents).select(
            *DOCUMENT_KEYS, extractor(col("text")).alias("features")
        )
        flagged_df = shuffle_join(
            features_df,
            matched_ids.withColumn("trusted", lit(True)),
            ["doc_id"],
            "left",
        )
        training_df = materialize(
            flagged_df.join(sample, "doc_id", "left").fillna(False)
        )
        return cls(extractor, fit(training_df, penalty), training_df)

    def score(self, text: Column) -> Column:
        """Return the probability that an arbitrary text is high quality."""
        return self.model.score(self.features(text))

    def scores(self) -> DataFrame:
        """Return `doc_id`, `version` and `score` for every training row, without rereading the texts."""
        return self.described.select(
            *DOCUMENT_KEYS, self.model.score(col("features")).alias("score")
        )


def _bottom_k_sample(ids: DataFrame, size: int) -> DataFrame:
    """Sample the `size` lowest-hash ids. Hashes are uniform, so prefiltering to about 2 * `size` avoids a full sort."""
    fraction = 2 * size / max(ids.count(), 1)
    id_hash = xxhash64("doc_id")
    return ids.filter(id_hash / 2.0**64 + 0.5 <= fraction).orderBy(id_hash).limit(size)


def drop_low_quality(
    documents: DataFrame, trusted: DataFrame, threshold: float = 0.7
) -> DataFrame:
    """Keep the rows that score at least `threshold`, with all their columns.

    Each row is scored on its text alone, regardless of its id, with null treated as empty. If no document is
    trusted, there is no basis for filtering and all rows are kept.
    """
    classifier = QualityClassifier.learn(documents, trusted)
    if not classifier.model.weights.any():
        return documents
    return exclude_documents(
        documents, classifier.scores().filter(col("score") < threshold)
    )
