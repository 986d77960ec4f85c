"""Test that the toxicity training sample respects its size limits for any ID distribution."""

import pytest

from shoptrail.llm import toxicity

TRAINING_LIMITS = toxicity.TrainingConfig(max_positives=5, max_unlabelled=20)


def count_samples_by_label(documents_df, toxic_ids_df):
    sample_df = toxicity._sample_examples(documents_df, toxic_ids_df, TRAINING_LIMITS)
    return dict(sample_df.groupBy("positive").count().collect())


def test_sample_is_deduplicated_by_doc_id(spark):
    documents_df = spark.range(300).selectExpr(
        "id % 3 AS doc_id", "concat('text ', id) AS text"
    )
    assert count_samples_by_label(documents_df, documents_df.filter("doc_id = 0")) == {
        True: 1,
        False: 3,
    }


@pytest.mark.parametrize("crowded", ["NULL", "7"])
def test_skewed_doc_id_does_not_reduce_sample_size(spark, crowded):
    documents_df = spark.range(300).selectExpr(
        f"if(id < 20, id, {crowded}) AS doc_id", "concat('text ', id) AS text"
    )
    assert count_samples_by_label(documents_df, documents_df) == {True: 5, False: 20}
