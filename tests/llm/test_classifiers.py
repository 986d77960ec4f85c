import random

import pytest
from pyspark.sql.functions import avg

from shoptrail.llm import corpus, queries
from shoptrail.llm.language import build_dictionaries, identify_language
from shoptrail.llm.toxicity import (
    TrainingConfig,
    fit_from_labels,
    fit_toxicity,
    score_toxicity,
)
from shoptrail.sources.scratch import create_local_df
from tests.llm.support import collect_by_id, create_documents_df, prose


def test_language_identification_accuracy_on_held_out_documents(spark, medium_snapshot):
    labels_df = corpus.documents(spark, medium_snapshot).select("doc_id", "lang")
    rows = (
        queries.document_languages(spark, medium_snapshot)
        .join(labels_df, "doc_id")
        .collect()
    )
    is_correct = [row.lang == row.lang_pred for row in rows if row.held_out]
    assert sum(is_correct) / len(is_correct) > 0.95
    assert all(0 <= row.score <= 1 for row in rows)


def test_duplicate_texts_do_not_change_dictionaries(spark, small_snapshot):
    labelled_df = corpus.documents(spark, small_snapshot).select("lang", "text")
    baseline, with_duplicates = (
        build_dictionaries(
            labelled_df.union(spark.range(copies).selectExpr("'es'", "'hola'")), 8
        )
        for copies in (1, 200_000)
    )
    assert with_duplicates == baseline and len(baseline["es"]) > 1000


def test_language_is_undetermined_for_low_margin_or_non_alphabetic_text(spark):
    rng = random.Random(0)

    def generate_text(letters: str, num_words: int) -> str:
        return " ".join(
            letters[n % 5 :] + letters[: n % 3]
            for n in rng.choices(range(15), k=num_words)
        )

    labelled = [(lang, generate_text(lang * 3, 200)) for lang in ("abc", "xyz")]
    labelled += [(None, "q"), ("n", "1")]
    dictionaries = build_dictionaries(
        create_local_df(spark, labelled, "lang string, text string")
    )
    assert list(dictionaries) == ["abc", "xyz"]
    mostly_xyz = f"{generate_text('abc' * 3, 300)} {generate_text('xyz' * 3, 20_000)}"
    texts = [generate_text("ABC" * 3, 30), mostly_xyz, "q", "12 34 !", "", None]
    result_df = identify_language(create_documents_df(spark, texts), dictionaries)
    assert collect_by_id(result_df, "nearest_lang", "language") == {
        0: ("abc", "abc"),
        1: ("xyz", "xyz"),
        2: ("abc", "und"),
        **dict.fromkeys((3, 4, 5), ("und", "und")),
    }
    undetermined_df = identify_language(create_documents_df(spark, texts), {})
    assert set(collect_by_id(undetermined_df, "language", "score").values()) == {
        ("und", 0.0)
    }


def test_toxicity_recall_and_false_positive_rate_on_held_out_documents(
    spark, large_snapshot
):
    scores_df = queries.toxicity_scores(spark, large_snapshot).filter("held_out")
    by_label = scores_df.join(corpus.labels(spark, large_snapshot), "doc_id").groupBy(
        "toxic"
    )
    positive_rates = dict(by_label.agg(avg("predicted")).collect())
    assert positive_rates[1] > 0.9 and positive_rates[0] < 0.01


def test_unlabelled_toxic_documents_are_not_learned_as_negatives(spark):
    # The insults are synthetic. They appear in 20% of the texts, but few of those are labelled.
    rng = random.Random(0)
    insults = ["grobnik", "zlorch", "fnargle"]
    texts = [
        prose(rng, 80, 300) + f" {rng.choice(insults)}" * 3 * (n % 5 == 0)
        for n in range(1000)
    ]
    documents = create_documents_df(spark, texts)
    model = fit_toxicity(
        documents, documents.filter("doc_id % 20 = 0"), 0.2, TrainingConfig()
    )
    assert collect_by_id(score_toxicity(documents, model), "predicted") == {
        n: int(n % 5 == 0) for n in range(1000)
    }
    assert (model.weights > 0).all()
    edge_cases_df = create_documents_df(
        spark, [prose(rng, 20_000, 300) + " zlorch" * 900, None, ""]
    )
    assert collect_by_id(score_toxicity(edge_cases_df, model), "predicted") == {
        0: 1,
        1: 0,
        2: 0,
    }


def test_toxicity_prediction_depends_on_term_frequency(spark):
    # The insult is synthetic. Half of the texts use it once, and only 10% repeat it.
    rng = random.Random(1)
    term_counts = [8 if n % 10 == 0 else n % 2 for n in range(1000)]
    documents = create_documents_df(
        spark, [prose(rng, 200, 300) + " zlorch" * n for n in term_counts]
    )
    model = fit_toxicity(
        documents, documents.filter("doc_id % 20 = 0"), 0.1, TrainingConfig()
    )
    assert collect_by_id(score_toxicity(documents, model), "predicted") == {
        n: int(n % 10 == 0) for n in range(1000)
    }


@pytest.mark.parametrize(
    "labels", [[], [(0, None), (99, 1)], [(0, 0)], [(0, 1), (0, 0), (1, 1)]]
)
def test_uninformative_labels_produce_no_toxic_predictions(spark, labels):
    documents = create_documents_df(spark, ["a b", None, "c"])
    model = fit_from_labels(
        documents, create_local_df(spark, labels, "doc_id long, toxic int")
    )
    assert collect_by_id(score_toxicity(documents, model), "predicted") == {
        0: 0,
        1: 0,
        2: 0,
    }
