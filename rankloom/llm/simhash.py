"""Near-duplicate detection using SimHash (Charikar, 2002) and :mod:`rankloom.llm.pivots`."""

import itertools

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rankloom.llm.components import connected_components
from rankloom.llm.joins import skew_safe_left_join
from rankloom.llm.pivots import PivotSearch
from rankloom.llm.tasks import map_slices
from rankloom.llm.text import row_digest, sanitize_text
from rankloom.sources.storage import Scratch, materialize

SHINGLE_WORDS = 3
HASH_SEED = 42
# Shingles per batch, small enough that the per-bit counts cannot overflow uint16.
VOTE_BATCH_SIZE = 60_000


def simhash(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a ``bigint`` SimHash from the bits set in over half of the shingles' XXH64 hashes.

    The text is ASCII-lowercased and split on ASCII whitespace, and each shingle's words are joined
    with spaces. Every occurrence of a shingle is counted. Text shorter than ``shingle_words`` is
    treated as a single shingle, and null or blank text has fingerprint 0.
    """
    if shingle_words < 1:
        raise ValueError("shingle_words must be at least 1")

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        packed = b"".join(
            _fingerprint(text, shingle_words) for text in texts.to_pylist()
        )
        return pa.array(np.frombuffer(packed, "<i8"))

    return map_slices(
        compute_fingerprints, sanitize_text(text).cast("binary"), "bigint"
    )


def near_duplicate_groups(
    docs: DataFrame,
    search: PivotSearch = PivotSearch(),
    shingle_words: int = SHINGLE_WORDS,
    *,
    id_column: str = "doc_id",
    text: str = "text",
    scratch: Scratch | None = None,
) -> DataFrame:
    """Return the id, ``fingerprint``, ``component_id`` and ``component_size`` of each row.

    Rows share an edge if their fingerprints are within Hamming distance ``search.max_distance``,
    so null and blank texts fall in the same component. ``component_id`` is the minimum id in the
    connected component, and is null only if all its ids are null. Texts are read once and never
    shuffled. Fingerprints are deduplicated before the search, so exact copies add only one row to
    it. Duplicate rows each count toward the size, other columns are ignored, and empty input
    produces no rows.
    """
    fingerprint = simhash(text, shingle_words).alias("fingerprint")
    hashed = materialize(
        docs.select(F.col(id_column).alias("id"), fingerprint), scratch
    )
    with Scratch(docs.sparkSession) as tmp:
        grouped = hashed.groupBy("fingerprint")
        nodes = tmp.keep(
            grouped.agg(F.min("id").alias("first_id"), F.count("*").alias("n_rows"))
        )
        roots = connected_components(search.spanning_links(nodes, tmp), tmp)
        node_roots = tmp.keep(
            nodes.join(roots, F.col("fingerprint") == F.col("child"), "left").select(
                *nodes.columns, F.coalesce("parent", "fingerprint").alias("root")
            )
        )
        groups = node_roots.groupBy("root").agg(
            F.min("first_id").alias("component_id"),
            F.sum("n_rows").alias("component_size"),
        )
        groups = tmp.keep(groups.withColumn("n_rows", F.col("component_size")))
        labels = materialize(
            skew_safe_left_join(node_roots, groups, "root").drop("first_id", "root"),
            scratch,
        )
    return skew_safe_left_join(hashed, labels, "fingerprint").withColumnRenamed(
        "id", id_column
    )


def deduplicate_by_simhash(
    docs: DataFrame,
    search: PivotSearch = PivotSearch(),
    shingle_words: int = SHINGLE_WORDS,
    *,
    id_column: str = "doc_id",
    text: str = "text",
    scratch: Scratch | None = None,
) -> DataFrame:
    """Keep only the row with the smallest id in each group from :func:`near_duplicate_groups`.

    Null ids sort last, and ties are broken by a digest of the whole row. Identical rows are
    deduplicated, and all columns are preserved.
    """
    packed = docs.select(
        F.struct("*").alias("row"),
        F.col(id_column).alias("id"),
        F.col(text).alias("text"),
    )
    sort_key = F.struct(
        F.isnull("id").alias("is_null"), "id", row_digest("row").alias("digest")
    )
    ranked = packed.withColumn("rank", sort_key)
    groups = near_duplicate_groups(
        ranked, search, shingle_words, id_column="rank", scratch=scratch
    )
    canonical_digests = (
        groups.filter("rank = component_id").select("rank.digest").distinct()
    )
    distinct_rows = ranked.select("rank.digest", "row").dropDuplicates(["digest"])
    return distinct_rows.join(canonical_digests, "digest", "left_semi").select("row.*")


def _fingerprint(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    starts = range(min(shingle_words, len(words)))
    shingles = map(
        b" ".join, zip(*(itertools.islice(words, start, None) for start in starts))
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, itertools.repeat(HASH_SEED)), "<u8"
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), VOTE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + VOTE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(0, np.uint16)
    return np.packbits(2 * bit_counts > len(hashes)).tobytes()
