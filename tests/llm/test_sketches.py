"""Tests for threshold-scaled sketches: hash selection and similarity estimates."""

import struct

import pytest
import xxhash
from pyspark.sql import functions as F

from rankloom.llm import sketches
from rankloom.llm.sketches import (
    Sketcher,
    containment,
    fingerprint_documents,
    jaccard_similarity,
)
from rankloom.session import create_local_df
from tests.llm.corpus import (
    sort_nulls_first,
    make_edge_case_rows,
    get_physical_plan,
    random_text,
)
from tests.support import collect_sorted_rows


def reference_sketch(text, scale=8):
    words = (text or "").lower().encode().split()
    shingles = {
        b" ".join(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))
    }
    seed = xxhash.xxh64_intdigest(struct.pack("<i", 42), 42)
    hashes = {xxhash.xxh64_intdigest(shingle, seed) >> 1 for shingle in shingles}
    return sorted(value for value in hashes if value * scale < 2**63)


def sketch_pairs(spark, pairs):
    rows = [(i, *pair) for i, pair in enumerate(pairs)]
    df = create_local_df(spark, rows, "at int, a string, b string")
    return df.withColumns({name: Sketcher().sketch(name) for name in "ab"})


@pytest.mark.parametrize("scale", [1, 8])
def test_edge_case_sketches_keep_all_hashes_below_threshold(odd_docs, scale):
    result = fingerprint_documents(odd_docs.coalesce(2), Sketcher(scale))
    assert collect_sorted_rows(result) == sort_nulls_first(
        (doc_id, reference_sketch(text, scale))
        for doc_id, text in make_edge_case_rows()
    )
    assert not any(
        operator in get_physical_plan(result)
        for operator in ("Python", "Arrow", "Exchange")
    )
    assert fingerprint_documents(odd_docs.limit(0)).isEmpty()


def test_containment_detects_short_text_within_long_text(spark):
    short_text = random_text(1, 1000)
    other_text = random_text(2, 1000)
    long_text = random_text(3, 60_000)
    pairs = sketch_pairs(
        spark,
        [
            (short_text, f"{long_text} {short_text}"),
            (f"{short_text} {other_text}", f"{long_text} {short_text}"),
            (short_text, long_text),
            (None, ""),
            (None, short_text),
        ],
    )
    rows = collect_sorted_rows(
        pairs.select("at", containment("a", "b"), jaccard_similarity("a", "b"))
    )
    assert [row[1] for row in rows] == [1, pytest.approx(0.5, abs=0.08), 0, 1, 0]
    assert [row[2] for row in rows] == pytest.approx(
        [1 / 61, 1 / 62, 0, 1, 0], abs=0.004
    )


def test_empty_sketch_falls_back_to_exact_shingle_containment(spark):
    short_text, other_text = [
        text for seed in range(9) if not reference_sketch(text := random_text(seed, 6))
    ][:2]
    cases = [
        (short_text, short_text, 1),
        (short_text, other_text, 0),
        (short_text, None, 0),
        (short_text, short_text.rpartition(" ")[0], 0.5),
        (short_text, f"{random_text(9, 500)} {short_text}", 1),
        (None, short_text, 0),
        (None, " ", 0),
        (None, "", 1),
    ]
    df = create_local_df(spark, cases, "a string, b string, expected double")
    sketcher = Sketcher()
    containment_col = sketcher.text_containment(
        "a", "b", sketcher.sketch("a"), sketcher.sketch("b")
    )
    assert collect_sorted_rows(
        df.select("a", "b", containment_col)
    ) == collect_sorted_rows(df)


def test_merge_rescale_and_hex_round_trip(spark):
    words = random_text(1, 900).split()
    pair_df = sketch_pairs(spark, [(" ".join(words[:500]), " ".join(words[496:]))])
    full_text = " ".join(words)
    merged = sketches.merge("a", "b")
    row = pair_df.select(
        merged, Sketcher(32).rescale(merged), sketches.from_hex(sketches.to_hex(merged))
    ).first()
    assert list(row) == [
        reference_sketch(full_text),
        reference_sketch(full_text, 32),
        reference_sketch(full_text),
    ]
    exploded_df = pair_df.select("at", F.explode(F.array("a", "b")).alias("sketch"))
    assert [
        row[1]
        for row in collect_sorted_rows(
            sketches.merge_sketches_by_group(exploded_df, "at")
        )
    ] == reference_sketch(full_text)
