"""Tests for speculative BPE against a reference implementation and the tokenizers library."""

import hashlib
import itertools
import json
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from rankloom.llm import bpe, queries
from rankloom.llm import vocabulary as vocabularies
from rankloom.llm.merges import MergeTable
from rankloom.llm.tasks import sizes_to_offsets
from rankloom.llm.vocabulary import Vocabulary, pack_id_lists
from rankloom.session import create_local_df
from tests.brute_force import read_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    sort_nulls_first,
    make_edge_case_rows,
    get_physical_plan,
    random_text,
)
from tests.support import collect_sorted_rows

VOCABULARY_FILES = [queries.BYTE_VOCABULARY, queries.WORD_VOCABULARY]
EDGE_CASE_FRAGMENTS = [
    *" \n\t\r.,!'#sAé1\u0301\u00a0\u2003\u3000\u0085Σİ",
    "'ll",
    "the",
    "<|endoftext|>",
]
edge_case_texts = st.lists(
    st.sampled_from(EDGE_CASE_FRAGMENTS) | st.characters(codec="utf-8")
).map("".join)


@cache
def coders(name):
    content = Vocabulary.load(name).content
    return (
        Tokenizer.from_buffer(content),
        bpe.SpeculativeEncoder(content),
        bpe.Decoder(content),
    )


def reference_bpe_merge(word, merges):
    word = list(word)
    while True:
        candidates = [
            (rank, pos)
            for pos, pair in enumerate(itertools.pairwise(word))
            for rank, merge in enumerate(merges)
            if merge[:2] == pair
        ]
        if not candidates:
            return word
        rank, pos = min(candidates)
        word[pos : pos + 2] = [merges[rank][2]]


@st.composite
def merge_lists(draw):
    pairs = []
    for _ in range(draw(st.integers(0, 12))):
        token = st.integers(0, len(pairs) + 1)
        if (pair := draw(st.tuples(token, token))) not in pairs:
            pairs.append(pair)
    return [(*pair, 2 + rank) for rank, pair in enumerate(pairs)]


@settings(deadline=None, max_examples=300)
@given(
    merge_lists(),
    st.lists(st.lists(st.integers(0, 1), min_size=1, max_size=14), max_size=8),
)
def test_speculative_encoding_matches_reference_bpe(merges, words):
    table = MergeTable(np.array(merges, np.int64).reshape(-1, 3), 2 + len(merges))
    symbols = np.array([symbol for word in words for symbol in word], np.int64)
    tokens, offsets = table.encode(symbols, sizes_to_offsets(list(map(len, words))))
    encoded = [tokens[start:end].tolist() for start, end in itertools.pairwise(offsets)]
    assert encoded == [reference_bpe_merge(word, merges) for word in words]


def test_only_mispredicted_words_fall_back_to_merging(word_vocabulary, monkeypatch):
    tokenizer, encoder, _ = coders(queries.WORD_VOCABULARY)
    words = random_text(5, 500).split()
    tokens, word_indices = encoder.merges.propose(*encoder.spell(words))
    n_mispredicted = sum(
        tokens[word_indices == i].tolist() != tokenizer.encode(word).ids
        for i, word in enumerate(words)
    )
    calls, merge = [], encoder.merges.merge
    monkeypatch.setattr(
        encoder.merges, "merge", lambda word: calls.append(word) or merge(word)
    )
    encoder.merges.encode(*encoder.spell(words))
    assert 0 < len(calls) == n_mispredicted < len(words)


@pytest.mark.parametrize("name", VOCABULARY_FILES)
@settings(deadline=None, max_examples=200)
@given(texts=st.lists(edge_case_texts, min_size=1, max_size=4))
def test_encode_matches_tokenizers_library(name, texts):
    tokenizer, encoder, _ = coders(name)
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert encoder.encode(pa.array(texts)) == pack_id_lists(expected)


@pytest.mark.parametrize("name", VOCABULARY_FILES)
@settings(deadline=None)
@given(
    rows=st.lists(
        st.lists(st.integers(0, 300) | st.integers(49_400, 51_000)), min_size=1
    )
)
def test_decode_matches_tokenizers_library(name, rows):
    tokenizer, _, decoder = coders(name)
    expected = [tokenizer.decode(ids, skip_special_tokens=False) for ids in rows]
    assert decoder.decode(pack_id_lists(rows)).to_pylist() == expected


def test_cache_eviction_does_not_change_encoding(monkeypatch):
    tokenizer, encoder, _ = coders(queries.BYTE_VOCABULARY)
    monkeypatch.setattr(vocabularies, "MEMO_PIECES", 30)
    for seed in (1, 2, 1, 3):
        text = random_text(seed, 20)
        assert encoder.encode(pa.array([text])) == pack_id_lists(
            [tokenizer.encode(text).ids]
        )


@pytest.mark.parametrize("added", [[], ["hell"], [" "]])
@pytest.mark.parametrize("add_prefix_space", [False, True])
def test_library_encoder_matches_full_tokenizer(
    byte_vocabulary, added, add_prefix_space
):
    tokenizer = Tokenizer.from_buffer(byte_vocabulary.content)
    tokenizer.pre_tokenizer.add_prefix_space = add_prefix_space
    tokenizer.add_tokens(added)
    encode = vocabularies._build_library_encoder(
        "tokenizers", tokenizer.to_str().encode()
    )
    char_texts = [f"{char} a{char}b {char}{char}" for char in map(chr, range(0x180))]
    for texts in (
        ["hello shell"],
        ["1, 2"],
        [""],
        char_texts,
        list(filter(None, EDGE_CASE_TEXTS)),
    ):
        assert encode(pa.array(texts)) == pack_id_lists(
            [tokenizer.encode(text).ids for text in texts]
        )


def test_text_is_not_split_when_pre_tokenizer_regex_is_disabled(byte_vocabulary):
    spec = json.loads(byte_vocabulary.content)
    spec["pre_tokenizer"] |= {"use_regex": False, "add_prefix_space": True}
    content = json.dumps(spec).encode()
    text = "one.\n\ntwo, three"
    expected = Tokenizer.from_buffer(content).encode(text).ids
    assert bpe.SpeculativeEncoder(content).encode(
        pa.array([text, ""])
    ) == pack_id_lists([expected, []])


@pytest.mark.parametrize("name", VOCABULARY_FILES)
def test_encodes_and_decodes_edge_case_rows_on_spark(odd_docs, name):
    vocabulary, (tokenizer, *_) = Vocabulary.load(name), coders(name)
    result = odd_docs.select(
        "doc_id", bpe.encode("text", vocabulary).alias("ids")
    ).select("doc_id", bpe.unpack_ids("ids"), bpe.decode("ids", vocabulary))
    encoded = [
        (doc_id, tokenizer.encode(text or "").ids)
        for doc_id, text in make_edge_case_rows()
    ]
    expected = [(doc_id, ids, tokenizer.decode(ids, False)) for doc_id, ids in encoded]
    assert collect_sorted_rows(result) == sort_nulls_first(expected)
    if name == queries.BYTE_VOCABULARY:
        assert [row[2] for row in expected] == [
            text or "" for _, text in make_edge_case_rows()
        ]


def test_packs_and_unpacks_id_arrays(spark):
    arrays = [(1, None), (2, []), (3, [1, None, 70_000])]
    df = create_local_df(spark, arrays, "at int, ids array<int>")
    packed_df = df.select("at", bpe.pack_ids("ids").alias("ids"))
    assert collect_sorted_rows(
        packed_df.select("*", bpe.unpack_ids("ids"), bpe.count_ids("ids"))
    ) == [
        (1, b"", [], 0),
        (2, b"", [], 0),
        (3, bytes([1, 0, 0, 0, 0x70, 0x11, 1, 0]), [1, 70_000], 2),
    ]


def test_round_trip_job_matches_library_digests_without_shuffle(spark, small_dir):
    tokenizer = coders(queries.WORD_VOCABULARY)[0]
    expected = []
    for row in read_rows(small_dir, "documents"):
        ids = tokenizer.encode(row["text"], add_special_tokens=False).ids
        contents = np.array(ids, "<u4").tobytes(), tokenizer.decode(ids, False).encode()
        digests = (hashlib.sha256(content).hexdigest() for content in contents)
        expected.append((row["doc_id"], len(ids), *digests))
    result = queries.bpe_round_trip(spark, small_dir)
    plan = get_physical_plan(result)
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan
    assert collect_sorted_rows(result) == sorted(expected)


def test_rejects_unsupported_tokenizers(spark, word_vocabulary):
    with pytest.raises(ValueError, match="json"):
        bpe.encode("text", Vocabulary.load("piece_bpe_32k.model"))
    spec = json.loads(word_vocabulary.content) | {
        "pre_tokenizer": {"type": "Whitespace"}
    }
    with pytest.raises(ValueError, match="byte-level words"):
        bpe.encode("text", Vocabulary("tokenizers", json.dumps(spec).encode()))
