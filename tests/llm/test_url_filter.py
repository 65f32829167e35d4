"""Tests for URL rules and host reputation. All URLs and labels are synthetic."""

import random
from itertools import product

import numpy as np
import pytest

from rollcall.llm.jobs import URL_RULES, read_table, url_verdicts
from rollcall.llm.url_filter import (
    ALLOW,
    BLOCK,
    Rule,
    beta_quantile,
    filter_urls,
    compute_host_reputation,
)
from tests.compare import assert_same_rows
from tests.llm.corpus import with_conflicting_columns
from tests.samples import make_df


def make_pages_df(spark, rows):
    return with_conflicting_columns(
        make_df(spark, "page_id bigint, url string, bad boolean", rows)
    )


def test_longest_matching_rule_takes_precedence(spark):
    cases = {
        "https://Blog.EXAMPLE.org/en/12?x=/es/#top": (
            "blog.example.org",
            "/en/12",
            "example.org/en/1",
            BLOCK,
        ),
        "http://example.org/es/": ("example.org", "/es/", "example.org/es/", BLOCK),
        "http://example.org/ES/": ("example.org", "/ES/", "org/", ALLOW),
        "http://notexample.org/es/": ("notexample.org", "/es/", "org/", ALLOW),
        "http://example.org?/es/": ("example.org", "", None, ALLOW),
        "http://example.com:80/de/": ("example.com:80", "/de/", None, ALLOW),
        "x://com/de/\nnext://example.org/": (
            "com",
            "/de/\nnext://example.org/",
            "com/de/",
            BLOCK,
        ),
        "http://É.example.com/fr/": ("É.example.com", "/fr/", "com/fr/", ALLOW),
        f"http://{'a' * 100_000}/": ("a" * 100_000, "/", None, ALLOW),
        "example.org/es/": ("", "", None, ALLOW),
        "": ("", "", None, ALLOW),
        None: ("", "", None, ALLOW),
    }
    result_df = filter_urls(
        make_pages_df(spark, [(None, url, None) for url in cases] * 2), URL_RULES
    )
    assert_same_rows(
        result_df.select("host", "path", "rule", "verdict"), [*cases.values()] * 2
    )


def test_block_rule_takes_precedence_on_equal_length(spark):
    rules = [Rule(ALLOW, "a.example", "/"), Rule(BLOCK, "example", "/xy")]
    result_df = filter_urls(
        make_pages_df(spark, [(1, "http://a.example/xyz", False)]), rules
    )
    assert_same_rows(result_df.select("rule", "verdict"), [("example/xy", BLOCK)])


def test_domain_prior_dominates_until_host_has_enough_labels(spark):
    counts = {
        f"h{host}.good{domain}.example": (30, 1)
        for domain in range(6)
        for host in range(5)
    }
    counts |= {f"h{host}.spam.example": (30, 29) for host in range(5)}
    counts |= {
        "unlucky.good0.example": (1, 1),
        "hacked.good1.example": (40, 38),
        "honest.spam.example": (10, 0),
    }
    counts |= {"lucky.spam.example": (4, 3)}
    rows = [
        (1, f"http://{host}/", page < num_bad)
        for host, (total, num_bad) in counts.items()
        for page in range(total)
    ]
    rows += [
        (1, f"http://{path}", None)
        for path in ("new.spam.example/", "new.good2.example/", "h0.spam.example/ok")
    ]

    results = filter_urls(
        make_pages_df(spark, rows),
        [Rule(ALLOW, "spam.example", "/ok")],
        max_bad_rate=0.4,
    ).collect()
    blocked_urls = {row.host + row.path for row in results if row.verdict == BLOCK}
    spam_urls = {
        f"{name}.spam.example/"
        for name in ("h0", "h1", "h2", "h3", "h4", "lucky", "new")
    }
    assert blocked_urls == spam_urls | {"hacked.good1.example/"}
    assert all(0 <= row.bad_rate_bound < row.bad_rate < 1 for row in results)


def test_shrinkage_reduces_error_and_lower_bounds_cover_true_rates(spark):
    rng = random.Random(1)
    concentration = 20
    true_rates = {}
    for domain in range(60):
        domain_rate = rng.betavariate(2, 4)
        for host in range(15):
            true_rates[f"h{host}.d{domain}.example"] = rng.betavariate(
                concentration * domain_rate, concentration * (1 - domain_rate)
            )
    rows = [
        (host, rng.random() < rate)
        for host, rate in true_rates.items()
        for _ in range(rng.randint(1, 20))
    ]

    results = compute_host_reputation(
        make_df(spark, "host string, bad boolean", rows)
    ).collect()
    shrinkage_error = sum((row.bad_rate - true_rates[row.host]) ** 2 for row in results)
    assert (
        shrinkage_error
        < sum((row.bad / row.labelled - true_rates[row.host]) ** 2 for row in results)
        / 3
    )
    assert sum(
        true_rates[row.host] >= row.bad_rate_bound for row in results
    ) > 0.92 * len(true_rates)
    assert results[0].alpha + results[0].beta - results[0].labelled == pytest.approx(
        concentration, rel=0.4
    )


@pytest.mark.parametrize("probability", [0.01, 0.05, 0.5])
def test_beta_quantile_matches_closed_form_and_empirical_quantiles(probability):
    shapes = np.array([1e-9, 0.01, 0.2, 1, 3, 40, 1e9])
    ones = np.ones(7)
    assert beta_quantile(shapes, ones, probability) == pytest.approx(
        probability ** (1 / shapes), abs=1e-3
    )
    assert beta_quantile(ones, shapes, probability) == pytest.approx(
        1 - (1 - probability) ** (1 / shapes), abs=1e-3
    )

    alpha, beta = np.array(list(product(shapes[2:], shapes[3:]))).T
    empirical = np.quantile(
        np.random.default_rng(1).beta(alpha, beta, (200_000, len(alpha))),
        probability,
        axis=0,
    )
    assert beta_quantile(alpha, beta, probability) == pytest.approx(empirical, abs=5e-3)


def test_extracts_registered_domain_and_suffix_from_host(spark):
    expected = [
        ("a.b.example.co.uk", "example.co.uk", "co.uk"),
        ("user@www.example.com.:8080", "example.com", "com"),
        ("192.0.2.7:80", "192.0.2.7", ""),
        ("[2001:db8::1]", "[2001:db8::1]", ""),
        ("localhost", "localhost", "localhost"),
        ("", "", ""),
    ]
    labels_df = make_df(
        spark, "host string, bad boolean", [(host, True) for host, _, _ in expected]
    )
    assert_same_rows(
        compute_host_reputation(labels_df).select("host", "domain", "suffix"), expected
    )


def test_empty_input_returns_no_rows(spark):
    assert filter_urls(make_pages_df(spark, []), URL_RULES).isEmpty()


def test_job_returns_verdict_per_page_using_labels(spark, sample_dir):
    results = url_verdicts(spark, sample_dir).collect()
    assert_same_rows(
        [row[:1] for row in results],
        read_table(spark, sample_dir, "pages").select("page_id"),
    )
    assert {row.verdict for row in results} == {ALLOW, BLOCK} and all(
        row.bad_rate < 0.4 for row in results
    )
