"""Tests for SimHash clustering, pivot search and connected components against brute force."""

import itertools
import random

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from rankloom.llm import components, queries
from rankloom.llm.components import EDGE_SCHEMA, connected_components
from rankloom.llm.joins import skew_safe_left_join
from rankloom.llm.pivots import PivotSearch
from rankloom.llm.simhash import deduplicate_by_simhash
from rankloom.session import create_local_df
from rankloom.sources.storage import Scratch
from tests.brute_force import read_rows
from tests.llm.corpus import (
    sort_nulls_first,
    random_text,
    make_text_df,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows


def reference_simhash(text):
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_hamming_pairs(fingerprints, max_distance):
    pairs = itertools.combinations(sorted(set(fingerprints)), 2)
    return sorted(
        (b, a) for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= max_distance
    )


def reference_connected_components(nodes, edges):
    component_by_node = {node: {node} for node in nodes}
    for src, dst in edges:
        if component_by_node[src] is not component_by_node[dst]:
            merged = component_by_node[src] | component_by_node[dst]
            component_by_node.update(dict.fromkeys(merged, merged))
    return component_by_node


def make_clustered_fingerprints():
    """Generate sparse fingerprint clusters and a dense one that varies in only 12 bit positions."""
    rng = random.Random(1)
    fingerprints = {0, 1, 2**63, 2**63 - 1, 2**64 - 1}
    for bits, size in [(range(64), 12)] * 30 + [(rng.sample(range(64), 12), 500)]:
        center = rng.getrandbits(64)
        for _ in range(size):
            fingerprints.add(
                center ^ sum(1 << bit for bit in rng.sample(bits, rng.randrange(5)))
            )
    return np.array(sorted(fingerprints), np.uint64).view(np.int64).tolist()


@pytest.mark.parametrize("tables", ["small_dir", "odd_corpus", "empty_corpus"])
def test_job_matches_all_pairs_comparison(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    docs = [
        (row["doc_id"], reference_simhash(row["text"]))
        for row in read_rows(data_dir, "documents")
    ]
    fingerprints = [fingerprint for _, fingerprint in docs]
    clusters = reference_connected_components(
        fingerprints, reference_hamming_pairs(fingerprints, 2)
    )
    expected = []
    for doc_id, fingerprint in docs:
        members = [
            other_id
            for other_id, other_fingerprint in docs
            if other_fingerprint in clusters[fingerprint]
        ]
        canonical_id = min(
            (member for member in members if member is not None), default=None
        )
        expected.append((doc_id, f"{fingerprint:016x}", canonical_id, len(members)))
    assert collect_sorted_rows(
        queries.near_duplicates(spark, data_dir)
    ) == sort_nulls_first(expected)


@pytest.mark.parametrize(
    "distance, max_cell_rows", [(0, 9), (1, 9), (2, 9), (2, 999), (3, 999)]
)
def test_pivot_search_matches_brute_force(spark, as_if_large, distance, max_cell_rows):
    fingerprints = make_clustered_fingerprints()
    df = create_local_df(spark, zip(fingerprints), "fingerprint bigint")
    pairs = PivotSearch(distance, max_cell_rows).close_pairs(df, Scratch(spark))
    assert collect_sorted_rows(pairs) == reference_hamming_pairs(fingerprints, distance)


def test_oversized_cells_are_split(spark):
    dense_df = spark.range(4096).selectExpr("id AS fingerprint")
    cells = PivotSearch(max_cell_rows=300).cells(dense_df, Scratch(spark))
    assert cells.groupBy("cell").count().agg(F.max("count")).first()[0] <= 300


def test_distance_table_gives_lower_bounds_and_prunes_most_distant_pairs():
    fingerprints = np.array(make_clustered_fingerprints()[::3])
    table = PivotSearch().distance_table(fingerprints)
    lower_bounds = np.abs(table[:, None] - table).max(2)
    distances = np.bitwise_count((fingerprints[:, None] ^ fingerprints).view(np.uint64))
    assert (lower_bounds <= distances).all()
    assert np.mean(lower_bounds[distances > 2] > 2) > 0.99


def test_connected_components_handles_chains_stars_self_loops_and_duplicate_edges(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(components, "WINDOW_LINKS", 50)
    chain = random.Random(1).sample(range(-150, 150), 300)
    edges = [*itertools.pairwise(chain), *((999, leaf) for leaf in range(500, 700))]
    edges += [(1000, 1000), (1001, 1002), (1002, 1001), (1001, 1002)]
    component_by_node = reference_connected_components(itertools.chain(*edges), edges)
    roots = connected_components(
        create_local_df(spark, edges, EDGE_SCHEMA), Scratch(spark)
    )
    expected = [
        (node, min(members))
        for node, members in component_by_node.items()
        if node != min(members)
    ]
    assert collect_sorted_rows(roots) == sorted(expected)


def test_deduplication_keeps_one_row_per_cluster(spark):
    long_text = random_text(1, 5000)
    other_text = random_text(2, 50)
    rows = [
        (9, long_text),
        (3, f"{long_text} more"),
        (None, long_text.upper()),
        (5, other_text),
        (5, other_text),
    ]
    rows += [
        (5, other_text.upper()),
        (5, random_text(3, 50)),
        (7, None),
        (8, " "),
        (None, random_text(4, 50)),
    ]
    docs = with_conflicting_columns(make_text_df(spark, rows))
    deduped_df = deduplicate_by_simhash(docs)
    assert deduped_df.dtypes == docs.dtypes
    assert collect_sorted_rows(
        deduped_df.select("doc_id", F.lower("text"))
    ) == sort_nulls_first(
        [
            (3, f"{long_text} more"),
            (5, other_text),
            (5, random_text(3, 50)),
            (7, None),
            (None, random_text(4, 50)),
        ]
    )


def test_skew_safe_join_keeps_hot_key_spread_across_partitions(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr("rankloom.llm.joins.HOT_KEYS", 2)
    skewed_df = spark.range(6000, numPartitions=48).selectExpr(
        "if(id % 2 = 0, -1, id) AS key"
    )
    lookup_df = (
        skewed_df.filter("key < 5000").groupBy("key").agg(F.count("*").alias("n_rows"))
    )
    lookup_df = lookup_df.withColumn("value", -F.col("key"))
    joined_df = skew_safe_left_join(skewed_df, lookup_df, "key")
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        skewed_df.join(lookup_df.drop("n_rows"), "key", "left")
    )
    partition_counts = (
        joined_df.groupBy(F.spark_partition_id()).agg(F.count("value")).collect()
    )
    assert max(count for _, count in partition_counts) < 0.35 * 6000
