"""End-to-end tests for the corpus pipeline and its jobs, including edge-case and empty inputs."""

from collections import Counter

import pytest

import corpus_pipeline
from rankloom.llm import queries
from tests.brute_force import read_rows
from tests.llm.corpus import random_text, write_corpus


def english_share(rows):
    english = [row for row in rows if row["lang"] == "en"]
    return sum(row["n_chars"] for row in english) / sum(row["n_chars"] for row in rows)


def test_each_stage_transforms_previous_stage_output(spark, small_dir, tmp_path):
    documents = [tuple(row.values()) for row in read_rows(small_dir, "documents")]
    labels = [tuple(row.values()) for row in read_rows(small_dir, "labels")]
    high_quality_ids = {doc_id for doc_id, quality, _ in labels if quality}
    clean_texts = {
        doc_id: text
        for doc_id, text, *_ in documents
        if doc_id in high_quality_ids and len(text.split()) >= 50
    }
    longest = max(clean_texts.values(), key=len)
    # Synthetic cases: null text, non-Latin script, all caps, exact duplicate, whitespace variant.
    synthetic_texts = [
        None,
        random_text(1, 99, "абвгд"),
        longest.upper(),
        longest,
        longest.replace(" ", "  "),
    ]
    documents += [(1000 + i, text) for i, text in enumerate(synthetic_texts)]
    corpus = write_corpus(tmp_path, documents=documents, labels=labels)

    result = corpus_pipeline.run(spark, corpus, f"{tmp_path}/out")
    tables = [read_rows(f"{tmp_path}/out", name) for name, _ in corpus_pipeline.STAGES]
    lang_filtered, quality_filtered, deduped, mixed, encoded = (
        Counter(r["doc_id"] for r in t) for t in tables
    )
    assert (
        set(encoded) < set(deduped) < set(quality_filtered) < set(lang_filtered)
        and encoded == mixed
    )
    assert [
        sorted(doc_id for doc_id in ids if doc_id >= 1000)
        for ids in (lang_filtered, quality_filtered, deduped)
    ] == [
        [1002, 1003, 1004],
        [1003, 1004],
        [],
    ]
    assert set(clean_texts) <= set(quality_filtered) and max(mixed.values()) > 1
    assert (
        len({row["text"] for row in tables[2]})
        == len(tables[2])
        > 0.85 * len(tables[1])
    )
    assert {tuple(table[0]) for table in tables[:4]} == {
        tuple(read_rows(corpus, "documents")[0])
    }
    assert abs(english_share(tables[3]) - 0.4) < 0.1 < english_share(tables[2]) - 0.4
    assert result.columns == [
        "doc_id",
        "n_tokens",
        "ids_sha256",
        "decoded_sha256",
        "ids",
    ]


def test_pipeline_handles_edge_case_rows(spark, odd_corpus, tmp_path):
    result = corpus_pipeline.run(spark, odd_corpus, str(tmp_path))
    deduped = Counter(
        row["doc_id"] for row in read_rows(tmp_path, "simhash_near_dedup")
    )
    assert deduped == Counter([None, 4, 17, 18])
    assert set() < {row.doc_id for row in result.collect()} <= set(deduped)


@pytest.mark.parametrize(
    "job",
    [
        queries.token_counts,
        queries.language_predictions,
        queries.bpe_round_trip,
        queries.training_shards,
        queries.mixing_plan,
        corpus_pipeline.run,
    ],
    ids=lambda job: job.__name__,
)
def test_job_returns_no_rows_for_empty_corpus(spark, empty_corpus, job):
    assert job(spark, empty_corpus).collect() == []
