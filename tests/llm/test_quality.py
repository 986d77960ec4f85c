import random

import pytest

from shoptrail.llm.quality import fit_prior, classify_hosts, measure_quality, url_host
from shoptrail.sources.scratch import create_local_df
from tests.llm.support import collect_by_id, create_documents_df, prose
from tests.support import collect_sorted_rows


def test_repeated_word_count_matches_brute_force(spark):
    rng = random.Random(0)
    texts = [prose(rng, rng.randrange(70), 2) for _ in range(100)]
    expected = {}
    for doc_id, words in enumerate(text.split() for text in texts):
        windows = [words[i : i + 8] for i in range(len(words) - 7)]
        repeat_starts = [
            i for i, window in enumerate(windows) if windows.count(window) > 1
        ]
        expected[doc_id] = len({i + k for i in repeat_starts for k in range(8)})
    assert (
        collect_by_id(
            measure_quality(create_documents_df(spark, texts)), "n_repeat_words"
        )
        == expected
    )


def test_classify_hosts_flags_spam_host_but_not_host_with_small_sample(spark):
    host_counts = {f"ok{n}": (50, 2 + n % 9) for n in range(40)}
    host_counts |= {"spam": (100, 90), "small": (2, 2), None: (30, 29)}
    rows = [
        (host, n < failed, n < failed)
        for host, (total, failed) in host_counts.items()
        for n in range(total)
    ]
    quality_df = create_local_df(
        spark, rows, "host string, base_failed boolean, rule_failed boolean"
    )
    classified_df = classify_hosts(quality_df, "host")
    assert collect_sorted_rows(
        classified_df.filter("host_failed").select("host").distinct()
    ) == [("spam",)]
    assert (
        classified_df.filter("kept").count()
        == sum(total - failed for total, failed in host_counts.values()) - 10
    )
    assert "Python" not in classified_df._jdf.queryExecution().executedPlan().toString()


def test_fit_prior_recovers_beta_distribution_parameters(spark):
    rng = random.Random(1)
    sizes = [rng.randint(5, 200) for _ in range(3000)]
    host_counts = [
        (size, rng.binomialvariate(size, rng.betavariate(4, 16))) for size in sizes
    ]
    prior = fit_prior(
        create_local_df(spark, host_counts, "documents long, failures long")
    )
    assert (prior.mean, prior.strength) == pytest.approx((0.2, 20), rel=0.15)


def test_url_host_extracts_normalized_host(spark):
    urls = [["https://WWW.Example.org:8/a?b"], ["not a url"], [None]]
    hosts_df = create_local_df(spark, urls, "url string").selectExpr(url_host("url"))
    assert collect_sorted_rows(hosts_df) == [("example.org",), (None,), (None,)]
