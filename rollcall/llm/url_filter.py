"""URL allow/block filtering by explicit rules, falling back to host reputation.

Reputation is a hierarchical beta-binomial model: a host's bad-page rate has a beta prior centered on
its registered domain's rate, the domain's on its suffix's, and the suffix's on the global rate. The
prior strength at each level is estimated from the labels (empirical Bayes). A host with few labels
is therefore shrunk toward its parent, while one with many is scored mostly on its own pages.
"""

import math
import string
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollcall.llm.frames import join_with_auto_broadcast
from rollcall.operators.lookups import lookup
from rollcall.session import materialize
from rollcall.tasks import Columns, map_partitions

ALLOW, BLOCK = "allow", "block"

# Common two-label public suffixes. For any other host, the suffix is the last label.
MULTI_LABEL_SUFFIXES = (
    "ac.uk",
    "co.in",
    "co.jp",
    "co.nz",
    "co.uk",
    "co.za",
    "com.au",
    "com.br",
    "com.cn",
    "gov.uk",
    "org.uk",
)

# Lower and upper bounds on the prior strength, as a pseudo-count of pages.
WEAKEST_PRIOR, STRONGEST_PRIOR = 2.0, 1000.0

_CELL_EDGES = np.linspace(-1, 1, 801)


@dataclass(frozen=True)
class Rule:
    """An allow or block rule for URLs on a host or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = ""

    def __str__(self) -> str:
        return self.host + self.path


def extract_host_and_path(url: Column) -> list[Column]:
    """Extract the ASCII-lowercased ``host`` and the ``path`` after the first ``://``; both are empty without one."""
    host, path = (
        F.regexp_extract(F.coalesce(url, F.lit("")), "://([^/?#]*)([^?#]*)", group)
        for group in (1, 2)
    )
    return [
        F.translate(host, string.ascii_uppercase, string.ascii_lowercase).alias("host"),
        path.alias("path"),
    ]


def filter_urls(
    pages: DataFrame,
    rules: Sequence[Rule] = (),
    max_bad_rate: float = 0.5,
    confidence: float = 0.95,
    suffixes: Sequence[str] = MULTI_LABEL_SUFFIXES,
) -> DataFrame:
    """Assign an allow or block verdict to every page.

    The longest matching rule applies, and block rules win ties. If no rule matches, a page is blocked
    when its host's bad-page rate exceeds ``max_bad_rate`` with posterior probability ``confidence``.
    Each input row produces one output row and counts as one page, including duplicates and rows with
    a null id. URLs that are null or lack ``://`` are grouped under the empty host. Without labels,
    only rules can block a page. Empty input produces no rows, and extra columns are ignored.

    Args:
        pages: ``page_id``, ``url`` and the boolean label ``bad``, which is null for unlabelled pages.

    Returns:
        ``page_id``, ``host``, ``path``, ``rule``, ``verdict``, ``bad_rate`` and ``bad_rate_bound``.
    """
    urls = pages.select("page_id", *extract_host_and_path(F.col("url")), "bad")
    reputation = compute_host_reputation(urls, confidence, suffixes).select(
        "host", "bad_rate", "bad_rate_bound"
    )

    def matches_rule(rule: Rule) -> Column:
        return F.concat(F.lit("."), "host").endswith(f".{rule.host}") & F.col(
            "path"
        ).startswith(rule.path)

    def build_decision(rule: Column, verdict: Column) -> Column:
        return F.struct(rule.cast("string").alias("rule"), verdict.alias("verdict"))

    sorted_rules = sorted(
        rules, key=lambda rule: (-len(str(rule)), rule.verdict != BLOCK, str(rule))
    )
    rule_decisions = [
        F.when(
            matches_rule(rule), build_decision(F.lit(str(rule)), F.lit(rule.verdict))
        )
        for rule in sorted_rules
    ]
    fallback = build_decision(
        F.lit(None),
        F.when(F.col("bad_rate_bound") > max_bad_rate, BLOCK).otherwise(ALLOW),
    )
    classified = join_with_auto_broadcast(urls, reputation, ["host"]).withColumn(
        "decision", F.coalesce(*rule_decisions, fallback)
    )
    return classified.select(
        "page_id", "host", "path", "decision.*", "bad_rate", "bad_rate_bound"
    )


def compute_host_reputation(
    page_labels: DataFrame,
    confidence: float = 0.95,
    suffixes: Sequence[str] = MULTI_LABEL_SUFFIXES,
) -> DataFrame:
    """Compute the posterior bad-page rate per ``host`` from one row per page with a nullable ``bad`` label.

    Returns:
        ``host``, ``domain``, ``suffix``, the counts ``labelled`` and ``bad``, the posterior parameters
        ``alpha`` and ``beta``, the posterior mean ``bad_rate``, and the lower credible bound
        ``bad_rate_bound``, which the rate exceeds with probability ``confidence``.
    """
    host_counts = page_labels.groupBy("host").agg(
        F.count("bad").alias("labelled"), F.count_if("bad").alias("bad")
    )
    hosts = materialize(
        host_counts.select(
            "*",
            *_extract_domain_and_suffix(F.col("host"), suffixes),
            F.lit("").alias("root"),
        )
    )

    def sum_counts_by(*keys: str) -> DataFrame:
        return hosts.groupBy(*keys).agg(
            F.sum("labelled").alias("labelled"), F.sum("bad").alias("bad")
        )

    n_good = F.col("labelled") - F.col("bad")
    posteriors = sum_counts_by("root").withColumns(
        {"alpha": F.col("bad") + 0.5, "beta": n_good + 0.5}
    )
    posteriors = _shrink_toward_parent(
        sum_counts_by("root", "suffix"), posteriors, "root"
    )
    posteriors = _shrink_toward_parent(
        sum_counts_by("suffix", "domain"), posteriors, "suffix"
    )
    posteriors = _shrink_toward_parent(hosts, posteriors, "domain")

    def add_rate_and_bound(batch: pa.RecordBatch) -> Columns:
        alpha = batch["alpha"].to_numpy()
        beta = batch["beta"].to_numpy()
        return (
            *batch.columns,
            alpha / (alpha + beta),
            beta_quantile(alpha, beta, 1 - confidence),
        )

    return map_partitions(
        posteriors.select(
            "host", "domain", "suffix", "labelled", "bad", "alpha", "beta"
        ),
        lambda batches: map(add_rate_and_bound, batches),
        "host string, domain string, suffix string, labelled long, bad long, alpha double, beta double, "
        "bad_rate double, bad_rate_bound double",
    )


def beta_quantile(
    alpha: np.ndarray, beta: np.ndarray, probability: float
) -> np.ndarray:
    """Approximate the quantile of each beta distribution to about three decimal places.

    The log-odds density is unimodal and has no singularity. It is integrated on a grid that coarsens away from the mode.
    """
    unique_params, inverse_indices = np.unique(
        np.stack([alpha, beta], axis=1), axis=0, return_inverse=True
    )
    quantiles = []
    for a, b in unique_params:
        spread = math.sqrt(1 / a + 1 / b + 1 / a**2 + 1 / b**2)
        grid_scale = min(spread, 1)
        edges = math.log(a / b) + grid_scale * np.sinh(
            _CELL_EDGES * math.asinh(15 * spread / grid_scale)
        )
        midpoints = (edges[1:] + edges[:-1]) / 2
        log_density = -a * np.logaddexp(0, -midpoints) - b * np.logaddexp(0, midpoints)
        cumulative_mass = np.cumsum(
            np.exp(log_density - log_density.max()) * np.diff(edges)
        )
        quantiles.append(
            np.interp(probability * cumulative_mass[-1], cumulative_mass, edges[1:])
        )
    return 0.5 + 0.5 * np.tanh(np.array(quantiles)[inverse_indices] / 2)


def _shrink_toward_parent(
    children: DataFrame, parents: DataFrame, parent_key: str
) -> DataFrame:
    """Add each child's posterior. The prior mean is the parent's, excluding the child's pages to avoid double counting."""
    n_labelled = F.col("labelled")
    n_bad = F.col("bad")
    mean = F.col("prior_mean")
    joined = lookup(children, parents.select(parent_key, "alpha", "beta"), [parent_key])
    leave_one_out_mean = (F.col("alpha") - n_bad) / (
        F.col("alpha") + F.col("beta") - n_labelled
    )
    priors = materialize(
        joined.withColumn(
            "prior_mean",
            F.least(F.greatest(leave_one_out_mean, F.lit(1e-9)), F.lit(1 - 1e-9)),
        )
    )

    # Method of moments: a beta-binomial count has variance n m (1 - m) (1 + (n - 1) / (strength + 1)).
    excess_var = F.sum(
        (n_bad - n_labelled * mean) ** 2 / n_labelled - mean * (1 - mean)
    )
    excess_var, scale = (
        priors.filter(n_labelled > 0)
        .agg(excess_var, F.sum((n_labelled - 1) * mean * (1 - mean)))
        .first()
    )
    strength = (
        min(max(scale / excess_var - 1, WEAKEST_PRIOR), STRONGEST_PRIOR)
        if (excess_var or 0) > 0
        else STRONGEST_PRIOR
    )
    return priors.withColumns(
        {
            "alpha": strength * mean + n_bad,
            "beta": strength * (1 - mean) + n_labelled - n_bad,
        }
    )


def _extract_domain_and_suffix(host: Column, suffixes: Sequence[str]) -> list[Column]:
    """Extract the registered ``domain`` and public ``suffix``, ignoring userinfo, port and trailing dot.

    An IP address is its own domain and has an empty suffix.
    """
    hostname = F.regexp_replace(
        F.substring_index(host, "@", -1), r"\.?(:[0-9]*)?\z", ""
    )
    suffix_label_count = F.lit(1)
    for count in sorted({suffix.count(".") + 1 for suffix in suffixes}):
        candidates = [suffix for suffix in suffixes if suffix.count(".") + 1 == count]
        suffix_label_count = F.when(
            F.substring_index(hostname, ".", -count).isin(candidates), count
        ).otherwise(suffix_label_count)

    def get_last_labels(count: Column) -> Column:
        return F.call_function("substring_index", hostname, F.lit("."), -count)

    is_ip_address = hostname.rlike(r"^(\[|[0-9.]+\z)")
    return [
        F.when(is_ip_address, hostname)
        .otherwise(get_last_labels(suffix_label_count + 1))
        .alias("domain"),
        F.when(is_ip_address, "")
        .otherwise(get_last_labels(suffix_label_count))
        .alias("suffix"),
    ]
