import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import spark_partition_id

from shoptrail.llm import mixing
from shoptrail.llm.mixing import mix_sources, poisson_quantile, source_rates
from shoptrail.sources.scratch import create_local_df
from tests.llm.support import collect_by_id
from tests.support import collect_sorted_rows


@pytest.fixture(scope="module")
def documents(spark):
    sizes = {"web": 6000, "books": 1500, None: 500, "tiny": 1}
    sources = [source for source, size in sizes.items() for _ in range(size)]
    rows = [(n, f"{n:010d}", source) for n, source in enumerate(sources)] + [
        (-1, None, "blank")
    ]
    return create_local_df(spark, rows, "doc_id long, text string, source string")


@pytest.mark.parametrize("rate", [0.01, 1.0, 7.5, 5000.0])
def test_inverse_transform_sampling_matches_poisson_pmf(rate):
    counts = Counter(
        poisson_quantile(rate, (np.arange(100_000) + 0.5) / 100_000).tolist()
    )
    for count, frequency in counts.items():
        probability = math.exp(count * math.log(rate) - rate - math.lgamma(count + 1))
        assert frequency / 100_000 == pytest.approx(probability, abs=2e-5)


def test_mix_matches_source_weights_and_is_shuffled(documents):
    weights = {"web": 1, "books": 2, "tiny": 1, "blank": 5, "absent": 5}
    rows = mix_sources(documents, source_rates(documents, weights)).collect()
    proportions = {
        source: n / 8001 for source, n in Counter(row.source for row in rows).items()
    }
    assert proportions == pytest.approx(
        {"web": 0.25, "books": 0.5, "tiny": 0.25}, abs=0.025
    )
    copy_indices = [row.copy for row in rows if row.source == "tiny"]
    assert sorted(copy_indices) == list(range(len(copy_indices)))
    assert [row.shuffle_key for row in rows] == sorted(row.shuffle_key for row in rows)
    assert {row.source for row in rows[:100]} == set(proportions)


def test_copy_counts_match_reference_poisson_inverse_cdf(documents):
    rates_df = source_rates(documents, budget=3)
    rate_by_source = collect_by_id(rates_df, "rate", key="source")
    expected = Counter()
    for row in documents.selectExpr("*", "xxhash64(0, doc_id, text) AS draw").collect():
        rate = rate_by_source[row.source]
        remaining_mass = (row.draw % 2**64 >> 11) / 2**53
        probability = math.exp(-rate)
        while (remaining_mass := remaining_mass - probability) >= 0:
            expected[row.doc_id] += 1
            probability *= rate / expected[row.doc_id]
    assert (
        Counter(row.doc_id for row in mix_sources(documents, rates_df).collect())
        == expected
    )


def test_oversampled_document_is_balanced_across_range_partitions(documents, conf):
    conf("spark.sql.shuffle.partitions", "7")
    mixed_df = mix_sources(documents, source_rates(documents, {"tiny": 1}))
    rows = mixed_df.select(spark_partition_id(), "shuffle_key").collect()
    assert rows == sorted(rows, key=lambda row: row.shuffle_key)
    expected = dict.fromkeys(range(7), len(rows) / 7)
    assert Counter(partition_id for partition_id, _ in rows) == pytest.approx(
        expected, rel=0.15
    )


def test_temperature_sampling_upweights_smaller_sources(documents):
    rates = collect_by_id(source_rates(documents), "weight", "rate", key="source")
    assert rates["web"][0] == pytest.approx(2 * rates["books"][0])
    assert rates[None][1] > rates["books"][1] > rates["web"][1] > rates["blank"][1] == 0


def test_mix_depends_on_seed_but_not_partitioning_or_join_strategy(
    documents, monkeypatch
):
    rates_df = source_rates(documents)
    baseline = collect_sorted_rows(mix_sources(documents, rates_df))
    assert baseline != collect_sorted_rows(mix_sources(documents, rates_df, seed=1))
    monkeypatch.setattr(mixing, "BROADCAST_SOURCES", 0)
    assert baseline == collect_sorted_rows(
        mix_sources(documents.repartition(7), rates_df)
    )
