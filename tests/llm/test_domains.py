"""Tests for the domain classifier: training example selection, feature selection and accuracy."""

import zlib

import numpy as np
import pandas as pd
import pyarrow as pa

from rankloom.llm.domains import fit_domain_classifier
from rankloom.session import create_local_df
from tests.brute_force import read_rows
from tests.support import dataset_path


def fit(spark, examples, **options):
    rows = [(doc_id, *example) for doc_id, example in enumerate(examples)]
    labelled_df = create_local_df(
        spark, rows, "doc_id bigint, text string, domain string"
    )
    return fit_domain_classifier(labelled_df, labelled_df, **options)


def predict_domains(classifier, texts):
    return np.array(classifier.domains)[
        classifier.score(pa.array(list(texts)))[1].argmax(1)
    ]


def test_number_of_discriminative_features_is_not_capped(spark):
    domain_words = {
        domain: [f"{domain}{i}" for i in range(20_000)] for domain in ("food", "law")
    }
    classifier = fit(
        spark,
        [
            (" ".join(words[i:]), domain)
            for domain, words in domain_words.items()
            for i in range(12)
        ],
    )
    assert len(classifier.buckets) > 2**15
    for domain, words in domain_words.items():
        assert np.mean(predict_domains(classifier, words) == domain) > 0.95


def test_training_examples_are_deduplicated(spark):
    examples = [(f"court judge case{i}", "law") for i in range(40)]
    examples += [(f"flour oven dish{i}", "food") for i in range(40)]
    baseline, with_duplicates = (
        fit(spark, examples + [("writ of summons", "law")] * n, max_examples=50)
        for n in (1, 500)
    )
    np.testing.assert_array_equal(with_duplicates.buckets, baseline.buckets)
    np.testing.assert_array_equal(with_duplicates.weights, baseline.weights)


def test_detects_toxic_text_in_each_language_despite_many_duplicates(spark):
    docs, labels = (
        pd.DataFrame(read_rows(dataset_path("sf0.1"), n))
        for n in ("documents", "labels")
    )
    examples = docs.merge(labels)
    examples["domain"] = examples.lang.where(examples.toxic == 0, "toxic")
    duplicate_text = examples.text[examples.doc_id == 9404].item()
    is_held_out = examples.text.map(
        lambda text: text != duplicate_text and zlib.crc32(text.encode()) % 5 == 0
    )
    train = examples[~is_held_out]
    held_out = examples[is_held_out]
    classifier = fit(
        spark, [*zip(train.text, train.domain), *[(duplicate_text, "toxic")] * 200]
    )
    predictions = held_out.assign(
        flagged=predict_domains(classifier, held_out.text) == "toxic"
    )
    flag_rates = predictions.groupby(["toxic", "lang"]).flagged.mean()
    # Spanish has few toxic examples, so most of its abusive words are too rare to be discriminative.
    assert flag_rates[1].drop("es").min() > 0.8 and flag_rates[1]["es"] > 0.3
    assert flag_rates[0].max() < 0.01
