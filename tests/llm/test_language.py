"""Tests for language identification: hypervector operations, held-out accuracy and edge cases."""

import itertools
import zlib
from collections import Counter

import numpy as np
import pytest

from rankloom.llm import queries
from rankloom.llm.language import (
    HypervectorSpace,
    identify_languages,
    filter_by_language,
    fit_language_model,
)
from rankloom.session import create_local_df
from tests.brute_force import read_rows
from tests.llm.corpus import (
    sort_nulls_first,
    make_edge_case_rows,
    random_text,
    make_text_df,
    with_conflicting_columns,
)
from tests.support import dataset_path, collect_sorted_rows

LABELLED_SCHEMA = "text string, lang string"
EXAMPLES = [
    *((random_text(seed, 300), "latin") for seed in range(3)),
    *((random_text(seed, 300, "абвгдежзик"), "cyrillic") for seed in range(3)),
    (random_text(9, 300, "αβγδε"), None),
    (None, "silent"),
    ("123", "silent"),
]


def trigram_weights(text):
    letters = "".join(char.lower()[0] if char.isalpha() else " " for char in text or "")
    codes = [
        0,
        *(0 if char == " " else ord(char) for char in " ".join(letters.split())),
        0,
    ]
    trigram_counts = Counter(
        a << 42 | b << 21 | c for a, b, c in zip(codes, codes[1:], codes[2:])
    )
    return Counter(
        {trigram: count.bit_length() for trigram, count in trigram_counts.items()}
    )


def reference_bundle(weights):
    signs = 1 - 2.0 * HypervectorSpace().bind(np.array(list(weights)))
    return np.array(list(weights.values())) @ signs


@pytest.fixture(scope="module")
def model(spark):
    return fit_language_model(create_local_df(spark, EXAMPLES, LABELLED_SCHEMA))


def test_binding_is_sensitive_to_letter_order():
    trigrams = [
        a << 42 | b << 21 | c for a, b, c in itertools.product([0, 97, 98], repeat=3)
    ]
    signs = 1 - 2.0 * HypervectorSpace().bind(np.array(trigrams))
    assert (
        np.abs(
            signs @ signs.T / HypervectorSpace().dimensions - np.eye(len(trigrams))
        ).max()
        < 0.12
    )


def test_prototypes_bundle_only_labelled_texts_with_letters(model):
    assert model.languages == ("cyrillic", "latin")
    for name, prototype in zip(model.languages, model.prototypes):
        totals = sum(
            (trigram_weights(text) for text, lang in EXAMPLES if lang == name),
            Counter(),
        )
        sqrt_weights = {trigram: round(total**0.5) for trigram, total in totals.items()}
        np.testing.assert_array_equal(prototype, reference_bundle(sqrt_weights))


def test_edge_case_rows_are_classified_by_nearest_prototype(
    odd_docs, model, as_if_large
):
    expected = []
    for doc_id, text in make_edge_case_rows():
        if not (weights := trigram_weights(text)):
            expected.append((doc_id, "und", 0.0))
            continue
        doc_vector = reference_bundle(weights)
        norms = np.linalg.norm(model.prototypes, axis=1) * np.linalg.norm(doc_vector)
        cosines = model.prototypes @ doc_vector / norms
        expected.append(
            (doc_id, model.languages[cosines.argmax()], max(cosines.max(), 0))
        )
    actual = collect_sorted_rows(identify_languages(odd_docs, model))
    assert actual == [
        (*row[:2], pytest.approx(row[2], abs=1e-8))
        for row in sort_nulls_first(expected)
    ]


def test_filter_keeps_requested_languages_and_preserves_schema(spark, model):
    texts = [
        random_text(7, 50),
        random_text(7, 50, "абвгд"),
        random_text(7, 50, "אבגדה"),
        "12 34",
        "",
        None,
    ]
    docs = with_conflicting_columns(
        make_text_df(spark, [*enumerate(texts), (0, texts[0])])
    )
    filtered_df = filter_by_language(docs, model)
    assert filtered_df.dtypes == docs.dtypes
    assert collect_sorted_rows(filtered_df.select("doc_id")) == [(0,), (0,), (1,)]
    assert collect_sorted_rows(
        filter_by_language(docs, model, ["cyrillic"]).select("doc_id")
    ) == [(1,)]


def test_ties_break_alphabetically_and_empty_model_predicts_und(spark):
    docs = make_text_df(spark, [(1, "same words")])
    tied_df = create_local_df(
        spark, [("same words", "b"), ("same words", "a")], LABELLED_SCHEMA
    )
    assert collect_sorted_rows(
        identify_languages(docs, fit_language_model(tied_df))
    ) == [(1, "a", 1.0)]
    assert collect_sorted_rows(
        identify_languages(docs, fit_language_model(tied_df.limit(0)))
    ) == [(1, "und", 0.0)]


def test_accuracy_on_held_out_documents(spark):
    labels = {
        row["doc_id"]: row["lang"]
        for row in read_rows(dataset_path("sf0.01"), "documents")
    }
    rows = queries.language_predictions(spark, dataset_path("sf0.01")).collect()
    assert sorted(row.doc_id for row in rows) == sorted(labels)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in rows
    )
    assert (
        np.mean([row.lang_pred == labels[row.doc_id] for row in rows if row.held_out])
        > 0.99
    )
