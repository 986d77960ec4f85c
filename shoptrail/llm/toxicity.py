"""Toxicity classifier trained with positive-unlabelled (PU) learning.

Moderation provides toxic examples but no reliable clean ones. Given the class prior, the risk on
clean texts can still be estimated as the risk on unlabelled texts minus the contribution of the
toxic texts among them. A flexible model can overfit and drive that estimate negative, so it is
clamped at zero (Kiryo et al., 2017).
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, desc, expr, lit, xxhash64

from shoptrail.llm.columns import pack_row, with_computed
from shoptrail.llm.shingles import shingle_sets
from shoptrail.llm.words import ALPHANUMERIC_LOWER, TokenizedTexts, combine_hashes
from shoptrail.sources.scratch import materialize, release

# Word prefixes are also used as terms, so unseen inflections of an insult still match.
_STEM_BYTES = (4, 5, 6)
# Features are term densities. Each text's word count is smoothed by this amount, so a single word
# has about the same influence on a very short text as on a short one.
_PADDING_WORDS = 100
_SHINGLE_WORDS = 5
# Bounds on the score of a text with no matching terms, so it is never rejected.
_MIN_BASE_SCORE = 0.02
_MAX_BASE_SCORE = 0.2


@dataclass(frozen=True)
class TrainingConfig:
    """Size limits and hyperparameters for training.

    Attributes:
        max_positives: Maximum number of confirmed toxic documents, sampled by hash.
        max_unlabelled: Maximum number of unlabelled documents, sampled by hash.
        max_terms: Maximum vocabulary size. Together with the sample limits, this bounds memory use.
        min_evidence: Minimum log-likelihood ratio for a term's association with toxic texts.
        min_purity: Minimum estimated fraction of toxic texts among those containing a term.
        penalty: The L1 penalty on weights, per positive example.
        prior_margin: Multiplier that raises the prior for training. Underestimating the prior
            treats unlabelled toxic texts as clean, while overestimating it does little harm.
    """

    max_positives: int = 4000
    max_unlabelled: int = 12000
    max_terms: int = 1000
    min_evidence: float = 5.0
    min_purity: float = 0.6
    penalty: float = 0.05
    prior_margin: float = 1.1
    steps: int = 600
    learning_rate: float = 0.1


@dataclass(frozen=True)
class ToxicityModel:
    """Logistic model with hashed ``terms``, one weight per term density, and a ``bias``."""

    terms: np.ndarray
    weights: np.ndarray
    bias: float


def _hash_terms(texts: pa.Array) -> tuple[TokenizedTexts, list[np.ndarray]]:
    """Return the tokenized texts and per-word hashes for the full word and each prefix length."""
    words = TokenizedTexts(pc.utf8_lower(texts), ALPHANUMERIC_LOWER)
    stems = [
        combine_hashes(words.stem_hashes(size), np.uint64(size)) for size in _STEM_BYTES
    ]
    return words, [hashes.view(np.int64) for hashes in (words.hashes(), *stems)]


def _unit_density(words: TokenizedTexts) -> np.ndarray:
    return 100 / (words.counts + _PADDING_WORDS)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2


def _logit(probability: float) -> float:
    return float(np.log(probability / (1 - probability)))


def fit_from_labels(
    documents: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Fit a model with documents labelled toxic as positives and all documents as unlabelled.

    ``labels`` has columns ``doc_id`` and ``toxic``. Negative labels are only used to estimate the
    class prior. Null labels and labels for unknown ids are ignored. A document with multiple labels
    is toxic if any of them is positive.
    """
    labelled = labels.where("toxic IS NOT NULL")
    doc_labels = labelled.groupBy("doc_id").agg(expr("max(toxic) = 1 AS toxic"))
    matched_labels = materialize(
        doc_labels.join(documents.select("doc_id"), "doc_id", "left_semi")
    )
    prior = matched_labels.selectExpr("avg(int(toxic))").first()[0] or 0.0
    model = fit_toxicity(documents, matched_labels.where("toxic"), prior, config)
    release(matched_labels)
    return model


def _sample_examples(
    documents: DataFrame, toxic_ids: DataFrame, config: TrainingConfig
) -> DataFrame:
    """Materialize a (``positive``, ``text``) training sample, shuffling only the sampled texts."""

    def sample_ids(ids: DataFrame, size: int, is_positive: bool) -> DataFrame:
        distinct = (
            ids.select("doc_id")
            .dropna()
            .distinct()
            .withColumn("positive", lit(is_positive))
        )
        return distinct.orderBy(xxhash64("doc_id", "positive")).limit(size)

    def compute_minhashes(texts: pa.Array) -> list[list[int]]:
        sets = shingle_sets(texts, _SHINGLE_WORDS)
        return [[shingles[:1].view(np.int64).sum() for shingles in sets]]

    ids = sample_ids(toxic_ids, config.max_positives, True).union(
        sample_ids(documents, config.max_unlabelled, False)
    )
    # Keep one text per id, so duplicate ids cannot push the sample over its size limits.
    examples = (
        documents.select("doc_id", "text")
        .join(broadcast(ids), "doc_id")
        .groupBy("positive", "doc_id")
        .agg(expr("min(text) AS text"))
    )
    # Deduplicate by MinHash, which near-duplicates usually share. A large cluster of them would
    # otherwise make all of its words look significant.
    return materialize(
        with_computed(examples, ["text"], "likeness long", lambda: compute_minhashes)
        .groupBy("positive", "likeness")
        .agg(expr("min(nvl(text, '')) AS text"))
        .drop("likeness")
    )


def fit_toxicity(
    documents: DataFrame,
    toxic_ids: DataFrame,
    prior: float,
    config: TrainingConfig = TrainingConfig(),
) -> ToxicityModel:
    """Fit a model from confirmed ``toxic_ids`` and ``prior``, the fraction of toxic documents.

    Texts are deduplicated, null text is treated as empty, and rows with a null id are dropped. For
    duplicate ids, the lexicographically smallest text is used. If no term is significant, as when
    either input is empty, the model assigns every text the same low score.
    """
    sample = _sample_examples(documents, toxic_ids, config)
    class_sizes = dict(sample.groupBy("positive").count().collect())
    prior = min(max(prior * config.prior_margin, 1e-6), 1 - 1e-6)
    terms = (
        _select_significant_terms(sample, class_sizes, prior, config)
        if len(class_sizes) == 2
        else []
    )
    if not len(terms):
        release(sample)
        return ToxicityModel(
            np.zeros(0, np.int64), np.zeros(0), _logit(min(prior, _MAX_BASE_SCORE))
        )

    def compute_densities(texts: pa.Array) -> tuple:
        words, term_hashes = _hash_terms(texts)
        columns, doc_indices = (
            pd.Index(terms).get_indexer(np.concatenate(term_hashes)),
            words.places()[0],
        )
        matches = np.flatnonzero(columns >= 0)
        flat_indices = (
            doc_indices[matches % max(1, len(words))] * len(terms) + columns[matches]
        )
        flat_indices, counts = np.unique(flat_indices, return_counts=True)
        rows, columns = np.divmod(flat_indices, len(terms))
        offsets = np.searchsorted(rows, np.arange(len(texts) + 1))
        values = counts * _unit_density(words)[rows]
        return [pa.ListArray.from_arrays(offsets, x) for x in (columns, values)]

    schema = "columns array<long>, values array<double>"
    vectors = with_computed(sample, ["text"], schema, lambda: compute_densities)
    table = vectors.selectExpr(
        "positive", "columns", "values", "xxhash64(text) AS order"
    ).toArrow()
    release(sample)
    table = table.sort_by(
        [("positive", "ascending"), ("order", "ascending")]
    ).combine_chunks()
    features = (
        pc.list_parent_indices(table["columns"]).to_numpy(),
        pc.list_flatten(table["columns"]).to_numpy(),
        pc.list_flatten(table["values"]).to_numpy(),
    )
    weights, bias = minimise_risk(
        features, table["positive"].to_numpy(), len(terms), prior, config
    )
    return ToxicityModel(terms[weights > 0], weights[weights > 0], bias)


def _select_significant_terms(
    sample: DataFrame, class_sizes: dict, prior: float, config: TrainingConfig
) -> np.ndarray:
    """Select terms that are significantly overrepresented in toxic texts.

    Each term is tested separately for presence and for repetition, since a long clean text may
    contain a single mention of a term that toxic texts use repeatedly.
    """

    def extract_distinct_terms(texts: pa.Array) -> tuple[list, list]:
        words, term_hashes = _hash_terms(texts)
        hashes_by_text = np.split(np.stack(term_hashes), words.bounds[1:-1], axis=1)
        term_counts = [
            np.unique(hashes, return_counts=True) for hashes in hashes_by_text
        ]
        return [terms for terms, _ in term_counts], [
            terms[freq > 1] for terms, freq in term_counts
        ]

    positive_rate = class_sizes[True] / (class_sizes[True] + class_sizes[False])
    schema = "present array<long>, repeated array<long>"
    counts = (
        with_computed(sample, ["text"], schema, lambda: extract_distinct_terms)
        .selectExpr(
            "positive", "posexplode(array(present, repeated)) AS (usage, terms)"
        )
        .selectExpr("positive", "usage", "explode(terms) AS term")
        .groupBy("term", "usage")
        .agg(expr("count_if(positive) AS p"), expr("count_if(NOT positive) AS u"))
    )
    purity = f"{prior} * p / {class_sizes[True]} / ((u + 0.5) / {class_sizes[False]})"
    log_likelihood_ratio = f"""p * ln(p / (p + u) / {positive_rate})
        + if(u = 0, 0, u * ln(u / (p + u) / {1 - positive_rate}))"""
    top_terms = (
        counts.where(
            f"p > {positive_rate} * (p + u) AND {purity} >= {config.min_purity}"
        )
        .groupBy("term")
        .agg(expr(f"max({log_likelihood_ratio}) AS evidence"))
        .where(col("evidence") >= config.min_evidence)
        .orderBy(desc("evidence"), "term")
        .limit(config.max_terms)
    )
    return np.array([row.term for row in top_terms.select("term").collect()], np.int64)


def minimise_risk(
    features: tuple[np.ndarray, np.ndarray, np.ndarray],
    is_positive: np.ndarray,
    num_features: int,
    prior: float,
    config: TrainingConfig,
) -> tuple[np.ndarray, float]:
    """Minimise the non-negative PU risk with Adam, returning non-negative weights and a bias.

    The loss is the squared error of the score. It keeps scores calibrated, and because it is
    bounded, no single text can push the risk estimate far below zero.

    ``features`` is a sparse COO matrix (rows, columns, values) with ``num_features`` columns.
    """
    rows, columns, values = features
    positive_weights = is_positive * prior / is_positive.sum()
    # Sample weights for the risk on clean texts: the unlabelled risk minus the toxic contribution.
    negative_weights = ~is_positive / (~is_positive).sum() - positive_weights
    penalty = config.penalty * prior / is_positive.sum()
    weights, first_moment, second_moment = np.zeros((3, num_features))
    for step in range(1, config.steps + 1):
        weighted_sums = np.bincount(rows, values * weights[columns], len(is_positive))
        # Derive the bias from the toxic rate among low-signal texts. If learned by gradient
        # descent, it would rise to absorb any overestimate in the prior.
        is_low_signal = weighted_sums < 1
        base_rate = (positive_weights @ is_low_signal) / max(
            is_low_signal[~is_positive].mean(), 1e-9
        )
        bias = _logit(np.clip(base_rate, _MIN_BASE_SCORE, _MAX_BASE_SCORE))
        probabilities = _sigmoid(bias + weighted_sums)
        logit_gradients = positive_weights * (probabilities - 1)
        if negative_weights @ probabilities**2 > 0:
            logit_gradients += negative_weights * probabilities
        logit_gradients *= 2 * probabilities * (1 - probabilities)
        gradient = (
            np.bincount(columns, values * logit_gradients[rows], num_features) + penalty
        )
        first_moment += 0.1 * (gradient - first_moment)
        second_moment += 0.01 * (gradient**2 - second_moment)
        update = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-12)
        )
        weights = np.maximum(weights - config.learning_rate * update, 0)
    return weights, bias


def score_toxicity(
    documents: DataFrame, model: ToxicityModel, threshold: float = 0.3
) -> DataFrame:
    """Add a toxicity ``score`` in [0, 1], computed over the full text, and a ``predicted`` label.

    ``predicted`` is 1 if the score is at least ``threshold``, otherwise 0. Null or empty text gets
    the model's minimum score. Each input row produces one output row, scored on its text alone.
    """

    def create_scorer() -> Callable:
        index = pd.Index(model.terms)
        weights = np.append(model.weights, 0.0)

        def score(texts: pa.Array) -> list[np.ndarray]:
            words, term_hashes = _hash_terms(texts)
            sums = words.per_text(
                sum(weights[index.get_indexer(hashes)] for hashes in term_hashes)
            )
            return [_sigmoid(model.bias + sums * _unit_density(words))]

        return score

    scored = with_computed(documents, ["text"], "score double", create_scorer)
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = 0.3
) -> DataFrame:
    """Return the documents that score below ``threshold``, preserving the input columns."""
    scored = score_toxicity(pack_row(documents, "text"), model, threshold)
    return scored.where("predicted = 0").select("row.*")
