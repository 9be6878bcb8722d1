"""Tests for the keyed Feistel permutation and the training shards written in permuted order."""

import hashlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from rankloom.llm import queries
from rankloom.llm.feistel import FeistelPermutation
from rankloom.llm.training_order import (
    read_slots,
    read_training_order,
    write_training_order,
)
from tests.brute_force import read_rows
from tests.llm.corpus import make_edge_case_rows, make_text_df
from tests.support import collect_sorted_rows

END_TOKEN_ID = queries.BYTE_VOCABULARY_END_ID


def reference_training_order(
    rows, vocabulary, sequence_length, end_id=END_TOKEN_ID, key="epoch-1"
):
    """Return the sequences in slot order and the token count before padding."""

    def sort_key(row):
        return (
            row[0] is not None,
            row[0],
            hashlib.sha256((row[1] or "").encode()).digest(),
        )

    tokenizer = Tokenizer.from_buffer(vocabulary.content)
    stream = []
    for _, text in sorted(rows, key=sort_key):
        stream += [*tokenizer.encode(text or "", add_special_tokens=False).ids, end_id]
    sequences = np.array(stream + [end_id] * (-len(stream) % sequence_length)).reshape(
        -1, sequence_length
    )
    slots = FeistelPermutation(len(sequences), key).forward(np.arange(len(sequences)))
    return sequences[np.argsort(slots)], len(stream)


def read_shard_bytes(shard_dir):
    return [shard.read_bytes() for shard in sorted(shard_dir.glob("shard-*.bin"))]


@pytest.mark.parametrize("size", [0, 1, 2, 3, 4, 5, 17, 255, 256, 257, 10_000])
def test_permutation_is_bijective_and_round_trips(size):
    permutation = FeistelPermutation(size, "key")
    values = np.arange(size)
    slots = permutation.forward(values)
    assert sorted(slots) == list(values) == list(permutation.backward(slots))


def test_permutation_is_pseudorandom_per_key_and_supports_large_sizes():
    values = np.arange(5000)
    slots_a, slots_b = (FeistelPermutation(5000, key).forward(values) for key in "ab")
    for pair in [(values, slots_a), (slots_a, slots_b), (slots_a[1:], slots_a[:-1])]:
        assert abs(np.corrcoef(pair)[0, 1]) < 0.05
    large_permutation = FeistelPermutation(10**15, "a")
    assert list(large_permutation.backward(large_permutation.forward(values))) == list(
        values
    )
    with pytest.raises(ValueError, match="from 0 to"):
        large_permutation.forward([-1])


def test_writes_edge_case_rows_in_order_and_resumes_reading_from_slot(
    spark, odd_docs, byte_vocabulary, tmp_path, as_if_large
):
    output_dir = tmp_path / "out"
    options = {"sequence_length": 100, "shard_sequences": 400, "waves": 3}
    manifest = write_training_order(
        odd_docs, str(output_dir), byte_vocabulary, END_TOKEN_ID, **options
    )
    expected, n_tokens = reference_training_order(
        make_edge_case_rows(), byte_vocabulary, 100
    )
    assert (manifest.n_tokens, manifest.n_sequences) == (n_tokens, len(expected))
    starts = range(0, len(expected), 400)
    shards = [expected[start : start + 400].astype("<u2").tobytes() for start in starts]
    assert read_shard_bytes(output_dir) == shards and len(shards) > 3

    resumed = np.concatenate(list(read_slots(output_dir.as_uri(), start=799)))
    np.testing.assert_array_equal(resumed, expected[799:])
    rows = collect_sorted_rows(
        read_training_order(spark, str(output_dir), start=799).select("slot", "ids")
    )
    assert (
        rows
        == [(slot, ids.astype("<u4").tobytes()) for slot, ids in enumerate(expected)][
            799:
        ]
    )
    with pytest.raises(FileExistsError):
        write_training_order(odd_docs, str(output_dir), byte_vocabulary, END_TOKEN_ID)


def test_large_ids_use_uint32_and_full_sequences_are_not_padded(
    spark, byte_vocabulary, tmp_path
):
    rows = [(1, "one two three")] * 3
    docs = make_text_df(spark, rows)
    options = {"sequence_length": 3, "key": "other"}
    write_training_order(docs, f"{tmp_path}/o", byte_vocabulary, 70_000, **options)
    expected, n_tokens = reference_training_order(
        rows, byte_vocabulary, 3, 70_000, "other"
    )
    assert n_tokens == 12 and read_shard_bytes(tmp_path / "o") == [
        expected.astype("<u4").tobytes()
    ]


def test_job_returns_one_row_per_sequence(spark, small_dir, byte_vocabulary):
    docs = [(row["doc_id"], row["text"]) for row in read_rows(small_dir, "documents")]
    expected, n_tokens = reference_training_order(docs, byte_vocabulary, 2048)
    rows = collect_sorted_rows(queries.training_shards(spark, small_dir))
    slots, sequence_ids, _, offsets, token_counts, digests = zip(*rows)
    assert (
        list(slots)
        == sorted(sequence_ids)
        == list(range(len(expected)))
        != list(sequence_ids)
    )
    assert sum(token_counts) == n_tokens and list(offsets) == [
        4096 * slot for slot in slots
    ]
    assert list(digests) == [
        hashlib.sha256(ids.astype("<u4")).hexdigest() for ids in expected
    ]
