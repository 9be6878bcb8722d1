"""Tests for domain mixing: classification and fitting sampling rates to target token totals."""

from collections import Counter

import numpy as np
import pytest

from rankloom.llm import queries
from rankloom.llm.domains import fit_domain_classifier
from rankloom.llm.mixing import MixtureConfig, fit_mixture, resample
from rankloom.session import create_local_df
from tests.brute_force import read_rows
from tests.llm.corpus import make_edge_case_rows
from tests.support import dataset_path, collect_sorted_rows

LABELLED_SCHEMA = "doc_id bigint, text string, domain string"
EXAMPLES = [
    *((f"court judge case{number}", "law") for number in range(20)),
    *((f"flour oven dish{number}", "food") for number in range(20)),
    (None, "law"),
    ("court", None),
]
TEXTS = ["court judge"] * 60 + ["flour oven"] * 15 + ["court oven"] * 20 + ["flour"] * 5


@pytest.fixture(scope="module")
def classifier(spark):
    rows = [(doc_id, *example) for doc_id, example in enumerate(EXAMPLES)]
    labelled_df = create_local_df(
        spark, [*rows, rows[0], (None, "court", "other")], LABELLED_SCHEMA
    )
    return fit_domain_classifier(labelled_df, labelled_df)


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(doc_id, text, 10 + doc_id % 7) for doc_id, text in enumerate(TEXTS)]
    return create_local_df(
        spark, [*rows, (100, "court", None)], "doc_id long, text string, size int"
    )


def plan_arrays(mixture):
    return [np.array(column) for column in zip(*collect_sorted_rows(mixture.plan))][1:]


def test_mixture_meets_targets_with_soft_domain_assignments(docs, classifier):
    config = MixtureConfig({"law": 2, "food": 3, "unknown": 9}, epochs=1.5)
    mixture = fit_mixture(docs, classifier, config, tokens="size")
    tokens, posteriors, rates, copies = plan_arrays(mixture)
    assert classifier.domains == ("food", "law") and 0.2 < posteriors[80, 0] < 0.8
    totals = (rates * tokens) @ posteriors
    token_budget = 1.5 * tokens.sum()
    np.testing.assert_allclose(totals / token_budget, [0.6, 0.4], atol=config.tolerance)
    assert list(mixture.expected_tokens.values()) == pytest.approx(totals)
    assert 0 < rates[0] < rates[80] < rates[60] and (np.abs(copies - rates) < 1).all()
    sampled_counts = Counter(row.doc_id for row in resample(docs, mixture).collect())
    assert [sampled_counts[doc_id] for doc_id in range(101)] == list(copies)


def test_infeasible_target_yields_optimal_rates_within_bounds(docs, classifier):
    config = MixtureConfig({"food": 1}, max_rate=2, tolerance=1e-4)
    tokens, posteriors, rates, _ = plan_arrays(
        fit_mixture(docs, classifier, config, tokens="size")
    )
    target = np.array([tokens.sum(), 0])
    scale = np.maximum(tokens @ posteriors, target / 2)

    def compute_residuals(rates):
        return (rates * tokens) @ posteriors - target

    optimal_rates = np.ones(len(rates))
    for _ in range(5000):
        optimal_rates = (
            optimal_rates - posteriors @ (compute_residuals(optimal_rates) / scale)
        ).clip(0, 2)
    assert (rates.min(), rates.max()) == (0, 2)
    loss, min_loss = (
        sum(compute_residuals(r) ** 2 / scale) for r in (rates, optimal_rates)
    )
    assert loss == pytest.approx(min_loss, rel=1e-3)


def test_resampling_edge_case_rows_preserves_schema_and_matches_plan(
    odd_docs, classifier
):
    mixture = fit_mixture(
        odd_docs, classifier, MixtureConfig({"law": 1, "food": 1}, epochs=2.5)
    )
    resampled_df = resample(odd_docs, mixture)
    planned_counts = Counter()
    for row in (plan := mixture.plan.collect()):
        planned_counts[row.doc_id] += row.n_copies
    assert (
        len(plan) == len(make_edge_case_rows())
        and resampled_df.dtypes == odd_docs.dtypes
    )
    assert (
        Counter(row.doc_id for row in resampled_df.select("doc_id").collect())
        == planned_counts
    )
    n_words = [len((text or "").encode().split()) for _, text in make_edge_case_rows()]
    assert sorted(row.n_tokens for row in plan) == sorted(n_words)


def test_resample_is_noop_without_labels(spark, docs):
    empty_classifier = fit_domain_classifier(
        docs, create_local_df(spark, [(1, None, None)], LABELLED_SCHEMA)
    )
    assert collect_sorted_rows(
        resample(docs, fit_mixture(docs, empty_classifier, MixtureConfig({"law": 1})))
    ) == collect_sorted_rows(docs)


@pytest.mark.parametrize(
    "options", [{"weights": {"a": -1}}, {"epochs": 0}, {"epochs": 5}]
)
def test_rejects_invalid_mixture_config(options):
    with pytest.raises(ValueError):
        MixtureConfig(**{"weights": {}} | options)


def test_job_classifies_unlabelled_documents_and_meets_target_weights(spark):
    data_dir = dataset_path("sf0.01")
    weights = queries.BALANCED_LANGUAGES.weights
    plan = queries.mixing_plan(spark, data_dir).toPandas().set_index("doc_id")
    totals = (plan.rate * plan.n_tokens) @ plan[[f"p_{domain}" for domain in weights]]
    np.testing.assert_allclose(
        totals / plan.n_tokens.sum(), list(weights.values()), atol=0.005
    )
    labelled_ids = {row["doc_id"] for row in read_rows(data_dir, "labels")}
    predictions = plan[["p_en", "p_de", "p_fr", "p_es"]].idxmax(axis=1)
    unlabelled = [
        row
        for row in read_rows(data_dir, "documents")
        if row["doc_id"] not in labelled_ids
    ]
    assert (
        np.mean(
            [predictions[row["doc_id"]] == f"p_{row['lang']}" for row in unlabelled]
        )
        > 0.97
    )
