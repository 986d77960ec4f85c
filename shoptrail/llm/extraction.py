"""Extract a web page's main text as its maximum-scoring subsequence (Pasternack and Roth, 2009).

Words score positively and tags negatively, using logistic regression models fitted to labelled
pages. A word scores its probability of being main text, and a tag is penalised by its probability
of being outside the article. Both are scaled by the content probability of the enclosing elements,
so the region can span an advert. The article is the contiguous region with the maximum sum, found
in a single pass. All tag and class-name weights are learned rather than hand-tuned.
"""

import math
from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from functools import cache, lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, length, xxhash64

from shoptrail.llm.columns import with_computed
from shoptrail.llm.markup import Page, attribute_values, parse
from shoptrail.llm.page_features import (
    SEMANTIC_TAGS,
    Features,
    featurize_tokens,
    element_features,
)
from shoptrail.llm.specimens import specimen

NUM_SYNTHETIC_PAGES = 1000

# Maximum penalty for a tag outside the article, relative to a maximum word score of 1.
_TAG_COST = 4.0
# Exponent applied to a tag's odds, so that small penalties do not accumulate over many tags.
_TAG_SHARPNESS = 3
# Features seen in fewer examples than this share a single weight with unseen features.
_MIN_EXAMPLES = 3
_RARE, _ALWAYS = "(rare)", "(always)"

# A training example: (model name, features, label).
Example = tuple[str, Features, bool]


@dataclass(frozen=True)
class TokenWeights:
    """Per-feature log-odds weights for three binary classifiers.

    Attributes:
        tags: Predicts whether a tag is inside the article.
        words: Predicts whether a word is inside the article.
        elements: Predicts whether an element is content or boilerplate, regardless of position.
    """

    tags: Mapping[str, float] = field(default_factory=dict)
    words: Mapping[str, float] = field(default_factory=dict)
    elements: Mapping[str, float] = field(default_factory=dict)


class Scorer:
    """Scores tokens and elements with the given weights, keeping predictions in an LRU cache."""

    def __init__(self, weights: TokenWeights):
        memoize = lru_cache(maxsize=1 << 14)
        self.word = memoize(partial(_chance, weights.words))
        self._tag = memoize(partial(_chance, weights.tags, sharpness=_TAG_SHARPNESS))
        self._element = memoize(partial(_chance, weights.elements))

    def tag(self, features: Features) -> float:
        """Return the score of a tag, on the same scale as ``word``."""
        return -_TAG_COST * (1 - self._tag(features))

    def content(self, page: Page) -> list[float]:
        """Return the minimum content probability over each element and its ancestors."""
        probs = [1.0]
        for element, features in zip(
            page.elements[1:], element_features(page)[1:], strict=True
        ):
            probs.append(
                min(probs[element.parent], self._element(features) if features else 1)
            )
        return probs


def _chance(
    weights: Mapping[str, float], features: Features, sharpness: float = 1
) -> float:
    active_features = {
        feature if feature in weights else _RARE for feature in features
    } | {_ALWAYS}
    log_odds = math.fsum(weights.get(feature, 0.0) for feature in active_features)
    return (1 + math.tanh(sharpness * log_odds / 2)) / 2


def best_region(scores: Sequence[float]) -> slice:
    """Return the slice with the maximum positive sum, preferring the first and shortest on ties."""
    best, best_sum = slice(0, 0), 0.0
    start, running_sum = 0, 0.0
    for end, score in enumerate(scores, 1):
        running_sum += score
        if running_sum <= 0:
            start, running_sum = end, 0.0
        elif running_sum > best_sum:
            best, best_sum = slice(start, end), running_sum
    return best


def main_text(html: str, scorer: Scorer) -> str:
    """Return the text of the blocks that overlap the highest-scoring region, one per line.

    Text runs classified as boilerplate, such as an advert between two paragraphs, are dropped.
    Each is scored as a single word so that its length cannot bias the choice of region.
    """
    page = parse(html)
    content_probs = scorer.content(page)
    tokens = featurize_tokens(page, [p >= 0.5 for p in content_probs])
    scores = []
    block_texts = defaultdict(list)
    for token, block, num_words, features in tokens:
        score = (
            scorer.tag(features)
            if token.tag
            else scorer.word(features) if num_words else 1.0
        )
        score *= content_probs[token.element]
        scores.append(score * num_words if score >= 0.5 else score)
        if score >= 0.5:
            block_texts[block].append(token.text)
    region = tokens[best_region(scores)]
    blocks = range(region[0].block, region[-1].block + 1) if region else ()
    return "\n".join(
        filter(
            None, (" ".join("".join(block_texts[block]).split()) for block in blocks)
        )
    )


def extract_text(pages: DataFrame, weights: TokenWeights) -> DataFrame:
    """Add the main ``text`` extracted from each page's full ``html``, and its length ``n_chars``.

    Menus, headers, footers, sidebars, adverts, forms and comments are removed, even inside the
    article. Character references are decoded, whitespace within a block is collapsed to a single
    space, and blocks are joined with newlines.

    Null or empty pages, and pages without main text, produce an empty string. Ties go to the first
    region. Malformed HTML is parsed on a best-effort basis. Returns one row per input row.
    """

    def prepare() -> Callable:
        scorer = Scorer(weights)
        return lambda htmls: [
            [main_text(html or "", scorer) for html in htmls.to_pylist()]
        ]

    extracted_df = with_computed(pages, ["html"], "text string", prepare)
    return extracted_df.withColumn("n_chars", length("text").cast("long"))


def learn_weights(pages: DataFrame, max_pages: int = 2000) -> TokenWeights:
    """Fit weights on the synthetic pages plus any input pages whose ``html`` provides labels.

    Labels come from ``data-main`` attributes or from a page's only ``<article>`` element, which is
    masked in the features so that the weights generalise to pages without one. At most
    ``max_pages`` distinct pages are sampled by hash. Null and unlabelled pages are ignored.
    """
    teacher_weights = specimen_weights()

    def count_examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = Scorer(teacher_weights)
        htmls = (html.as_py() for batch in batches for html in batch[0])
        if counts := Counter(
            example for html in htmls for example in _extract_examples(html, scorer)
        ):
            rows = [
                (model, sorted(names), label, n)
                for (model, names, label), n in counts.items()
            ]
            yield pa.record_batch(
                [*map(pa.array, zip(*rows, strict=True))], [*group_cols, "count"]
            )

    group_cols = ["model", "features", "answer"]
    is_labelled = (
        r"regexp_count(html, '(?i)<article[\\s>]') = 1 OR html RLIKE 'data-main=.?1\\b'"
    )
    labelled_df = pages.filter(is_labelled).select(
        "html", xxhash64("html").alias("draw")
    )
    sample_keys_df = (
        labelled_df.select("draw").distinct().orderBy("draw").limit(max_pages)
    )
    counts_df = (
        labelled_df.join(broadcast(sample_keys_df), "draw", "left_semi")
        .select("html")
        .distinct()
        .mapInArrow(
            count_examples,
            "model string, features array<string>, answer boolean, count long",
        )
        .groupBy(group_cols)
        .sum("count")
    )
    examples = {
        (model, frozenset(names), label): n
        for model, names, label, n in counts_df.collect()
    }
    return (
        _fit(_synthetic_examples() + Counter(examples)) if examples else teacher_weights
    )


@cache
def specimen_weights() -> TokenWeights:
    """Return weights fitted on the built-in synthetic pages only."""
    return _fit(_synthetic_examples())


@cache
def _synthetic_examples() -> Counter[Example]:
    pages = map(specimen, range(NUM_SYNTHETIC_PAGES))
    return Counter(
        example for html in pages for example in _extract_examples(html, None)
    )


def _extract_examples(html: str, teacher: Scorer | None) -> Iterator[Example]:
    """Yield training examples from a labelled page, with and without semantic tags and classes.

    An ``<article>`` may also contain boilerplate, which the ``teacher`` model is used to identify.
    """
    page = parse(html)
    explicit_labels = [
        attribute_values(element.attributes).get("data-main")
        for element in page.elements
    ]
    use_article_tag = teacher is not None and "1" not in explicit_labels
    labels = [None]
    for element, label in zip(page.elements[1:], explicit_labels[1:], strict=True):
        is_article = use_article_tag and element.name == "article"
        labels.append("1" if is_article else label or labels[element.parent])

    if use_article_tag:
        is_content = [prob >= 0.5 for prob in teacher.content(page)]
        page = _mask_elements(page, {"article", "main"})
    else:
        is_content = [label != "0" for label in labels]
        for element_idx, features in enumerate(element_features(page)):
            if features and is_content[page.elements[element_idx].parent]:
                yield "elements", features, is_content[element_idx]

    main_positions = [
        pos for pos, token in enumerate(page.tokens) if labels[token.element] == "1"
    ]
    article_span = (
        range(main_positions[0], main_positions[-1] + 1) if main_positions else ()
    )
    masked_tokens = featurize_tokens(
        _mask_elements(page, SEMANTIC_TAGS, attributes=""), [True] * len(labels)
    )
    for pos, (token, _, _, features) in enumerate(featurize_tokens(page, is_content)):
        model = "tags" if token.tag else "words"
        if features and is_content[token.element]:
            yield model, features, pos in article_span
        # Skip boilerplate inside the article: once masked, it is indistinguishable from content.
        if features and (is_content[token.element] or pos not in article_span):
            yield model, masked_tokens[pos].features, pos in article_span


def _mask_elements(page: Page, tag_names: Iterable[str], **overrides: str) -> Page:
    """Return a copy of the page with the named elements replaced by ``<div>``."""
    tag_map = dict.fromkeys(tag_names, "div")
    elements = [
        e._replace(
            name=tag_map.get(e.name, e.name),
            block=tag_map.get(e.block, e.block),
            **overrides,
        )
        for e in page.elements
    ]
    return Page(page.tokens, elements)


def _fit(examples: Mapping[Example, int]) -> TokenWeights:
    by_model = defaultdict(list)
    for (model, features, label), count in examples.items():
        by_model[model].append((sorted(features), label, count))
    weights = {
        model: _fit_logistic_regression(sorted(rows))
        for model, rows in by_model.items()
    }
    return TokenWeights(**weights)


def _fit_logistic_regression(
    examples: Sequence[tuple[list[str], bool, int]],
    num_steps: int = 400,
    l2_penalty: float = 0.02,
) -> dict[str, float]:
    """Fit logistic regression by curvature-scaled gradient descent with Nesterov momentum."""
    feature_counts = Counter()
    for names, _, count in examples:
        feature_counts.update(dict.fromkeys(names, count))
    vocab = [
        _ALWAYS,
        _RARE,
        *(name for name, n in feature_counts.items() if n >= _MIN_EXAMPLES),
    ]
    feature_ids = {name: idx for idx, name in enumerate(vocab)}
    sparse_rows = [
        sorted({0, *(feature_ids.get(name, 1) for name in names)})
        for names, _, _ in examples
    ]
    row_lengths = np.array([len(features) for features in sparse_rows])
    col_indices = np.concatenate(sparse_rows)
    row_offsets = row_lengths.cumsum() - row_lengths
    labels = np.array([label for _, label, _ in examples])
    sample_weights = np.array([count for _, _, count in examples])

    def sum_by_feature(values: np.ndarray) -> np.ndarray:
        return np.bincount(
            col_indices, np.repeat(sample_weights * values, row_lengths), len(vocab)
        )

    weights = prev_weights = np.zeros(len(vocab))
    for step in range(num_steps):
        lookahead = weights + step / (step + 3) * (weights - prev_weights)
        probs = (
            1 + np.tanh(np.add.reduceat(lookahead[col_indices], row_offsets) / 2)
        ) / 2
        if step % 10 == 0:
            curvature = (
                sum_by_feature(row_lengths * (probs * (1 - probs) + 0.005)) + l2_penalty
            )
        gradient = sum_by_feature(probs - labels) + l2_penalty * lookahead
        prev_weights = weights
        weights = lookahead - gradient / curvature
    return dict(zip(vocab, weights.tolist(), strict=True))
