"""Tests that token counts match the tokenizer libraries and cached texts are not re-encoded."""

import json

import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from rankloom.llm import queries
from rankloom.llm.token_counts import CountCache, count_tokens
from rankloom.llm.vocabulary import Vocabulary
from tests.brute_force import read_rows
from tests.llm.corpus import sort_nulls_first, make_edge_case_rows, make_text_df
from tests.support import collect_sorted_rows


def make_reference_token_counter(vocabulary):
    if vocabulary.library == "sentencepiece":
        processor = SentencePieceProcessor(model_proto=vocabulary.content)
        return lambda text: len(processor.encode(text or ""))
    tokenizer = Tokenizer.from_buffer(vocabulary.content)
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False))


@pytest.fixture
def cache(spark, tmp_path):
    return CountCache(spark, f"{tmp_path}/cache")


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"]
)
def test_edge_case_token_counts_match_library(odd_docs, cache, name):
    vocabulary = Vocabulary.load(name)
    count = make_reference_token_counter(vocabulary)
    expected = [
        (doc_id, len((text or "").encode()), count(text), False)
        for doc_id, text in make_edge_case_rows()
    ]
    assert collect_sorted_rows(
        count_tokens(odd_docs, vocabulary, cache)
    ) == sort_nulls_first(expected)
    assert cache.entries().count() == len(
        {text or "" for _, text in make_edge_case_rows()}
    )


def test_encodes_only_cache_misses_and_caches_per_tokenizer(
    spark, cache, byte_vocabulary
):
    cached_docs = make_text_df(spark, [(1, "seen before")])
    # An impossible count proves a cache hit. Append it twice, as two jobs may add the same entry.
    sentinel_df = cached_docs.select(
        F.unhex(F.sha2("text", 256)).alias("digest"), F.expr("99L AS n_tokens")
    )
    cache.append(byte_vocabulary, sentinel_df.union(sentinel_df))
    docs = make_text_df(spark, [(1, "seen before"), (2, "new"), (3, "new")])
    expected = [(1, 11, 99, True), (2, 3, 1, False), (3, 3, 1, False)]
    assert collect_sorted_rows(count_tokens(docs, byte_vocabulary, cache)) == expected
    files = cache.entries().inputFiles()
    assert [
        row[3]
        for row in collect_sorted_rows(count_tokens(docs, byte_vocabulary, cache))
    ] == [True] * 3
    assert sorted(cache.entries().inputFiles()) == sorted(files)

    truncation = {
        "max_length": 1,
        "strategy": "LongestFirst",
        "stride": 0,
        "direction": "Right",
    }
    modified_spec = json.loads(byte_vocabulary.content) | {"truncation": truncation}
    other_vocabulary = Vocabulary("tokenizers", json.dumps(modified_spec).encode())
    assert collect_sorted_rows(count_tokens(cached_docs, other_vocabulary, cache)) == [
        (1, 11, 2, False)
    ]


def test_invalid_utf8_is_counted_as_replacement_character(
    spark, cache, byte_vocabulary
):
    docs = spark.range(1).selectExpr("id AS doc_id", "string(X'61FF62') AS text")
    expected = make_reference_token_counter(byte_vocabulary)("a\ufffdb")
    assert collect_sorted_rows(count_tokens(docs, byte_vocabulary, cache)) == [
        (0, 5, expected, False)
    ]


def test_job_counts_tokens_for_every_document(
    spark, small_dir, byte_vocabulary, as_if_large
):
    count = make_reference_token_counter(byte_vocabulary)
    expected = [
        (
            row["doc_id"],
            len(row["text"].encode()),
            n := count(row["text"]),
            n > 512,
            False,
        )
        for row in read_rows(small_dir, "documents")
    ]
    assert collect_sorted_rows(queries.token_counts(spark, small_dir)) == sorted(
        expected
    )


def test_rejects_unsupported_vocabulary_file_extension():
    with pytest.raises(ValueError, match="must end in"):
        Vocabulary.load("byte_bpe_50k.tiktoken")
