"""Fixity audits of WARC archives with Merkle trees.

Building a tree hashes every record, then each ordered range of offsets, each file, and buckets of
files, up to one root. Two replicas are equal if their roots match. If not, an audit traverses both
trees, descends only into subtrees that differ, and reports the mismatched records. A tree is a set
of Parquet tables, so each replica's tree can be built at its own location and at a different time.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rankloom.llm.warc import read_warc
from rankloom.sources.storage import (
    Scratch,
    escape_glob,
    materialize,
    require_paths_absent,
)

BUCKET_EXPR = "pmod(xxhash64(scope), 1024)"
# Tree levels, bottom-up, with the SQL that derives a node's key (scope, place) from a child's key.
# A record's scope is its file and its place is its offset. A leaf spans 64 KiB and a branch 16 MiB.
# Files are hashed into 1024 buckets ("shelves"), so a million files give a fan-out of about 1000.
LEVELS = {
    "leaves": ("scope", "shiftright(place, 16)"),
    "branches": ("scope", "shiftright(place, 8)"),
    "files": ("scope", "0L"),
    "shelves": ("''", BUCKET_EXPR),
    "root": ("''", "0L"),
}
NODE_SCHEMA = "scope string, place bigint, digest binary, shelf bigint"
RECORD_SCHEMA = (
    f"{NODE_SCHEMA}, length bigint, is_readable boolean, record_id string, url string"
)
NODE_KEY_COLUMNS = ["scope", "place"]


@dataclass(frozen=True)
class MerkleTree:
    """A persisted tree: one table per level plus a records table, each clustered by ``shelf``."""

    spark: SparkSession
    path: str

    def table(self, name: str) -> DataFrame:
        """Read the node table of a level, or the ``records`` table."""
        schema = NODE_SCHEMA if name in LEVELS else RECORD_SCHEMA
        return self.spark.read.schema(schema).parquet(
            escape_glob(f"{self.path}/{name}")
        )

    def root(self) -> str | None:
        """Return the root digest in hexadecimal, or ``None`` if the archive is empty."""
        node = self.table("root").first()
        return node and node.digest.hex()


def build_merkle_tree(spark: SparkSession, archive: str, path: str) -> MerkleTree:
    """Read an archive once and write its Merkle tree to a new directory.

    The root covers every byte, readable or not, with its offset and its file's relative path. It
    does not depend on the archive's location. Only digests are shuffled.
    """
    require_paths_absent(spark, path)
    tree = MerkleTree(spark, path)
    read_warc(spark, archive, blocks=False).selectExpr(
        "file AS scope",
        "offset AS place",
        "sha256 AS digest",
        f"{BUCKET_EXPR} AS shelf",
        "length",
        "is_readable",
        "headers['warc-record-id'] AS record_id",
        "headers['warc-target-uri'] AS url",
    ).write.parquet(f"{path}/records")
    child_line = F.concat_ws(
        ":", F.length("scope"), "scope", "place", F.hex("digest")
    ).alias("line")
    for child_level, level in zip(["records", *LEVELS], LEVELS):
        lines = F.sort_array(F.collect_list(F.struct(*NODE_KEY_COLUMNS, child_line)))[
            "line"
        ]
        digest = F.unhex(F.sha2(F.concat_ws("\n", F.lit(level), lines), 256))
        nodes = (
            tree.table(child_level)
            .groupBy(_parent_key(level))
            .agg(digest.alias("digest"))
        )
        bucketed = nodes.select("parent.*", "digest").withColumn(
            "shelf", F.expr(BUCKET_EXPR)
        )
        bucketed.sortWithinPartitions("shelf").write.parquet(f"{path}/{level}")
    return tree


def audit_replicas(
    expected: MerkleTree, actual: MerkleTree, scratch: Scratch | None = None
) -> DataFrame:
    """Compare the trees of two replicas and return one row per file offset at which they differ.

    The columns are ``file``, ``offset``, ``finding``, ``expected_length``, ``actual_length``,
    ``record_id`` and ``url``. The finding is ``missing`` or ``unexpected`` if an entry starts at
    that offset in only one replica, ``unreadable`` if the actual bytes are not a valid record, and
    otherwise ``altered``. Inserted or removed bytes affect all later offsets of their file.
    If the roots match, the result is empty and no lower level is read. Scans likewise skip the
    nodes of matching buckets.
    """
    with Scratch(expected.spark) as local_scratch:
        frontier = local_scratch.keep(
            _diff_nodes(expected.table("root"), actual.table("root"))
        )
        levels_top_down, bucket_filter = [*reversed(LEVELS), "records"], F.lit(True)
        for level, child_level in zip(levels_top_down, levels_top_down[1:]):
            if frontier.isEmpty():
                empty_records = expected.table("records").limit(0)
                return _classify_differences(_diff_nodes(empty_records, empty_records))
            if level == "shelves":
                bucket_filter = F.col("shelf").isin(
                    [bucket.place for bucket in frontier.collect()]
                )
            parents = frontier.select(F.struct(*NODE_KEY_COLUMNS).alias("parent"))
            children = (
                tree.table(child_level)
                .filter(bucket_filter)
                .select("*", _parent_key(level))
                .join(parents, "parent", "left_semi")
                for tree in (expected, actual)
            )
            frontier = materialize(
                _diff_nodes(*children),
                local_scratch if child_level in LEVELS else scratch,
            )
    return _classify_differences(frontier)


def _parent_key(level: str) -> Column:
    scope_expr, place_expr = LEVELS[level]
    return F.expr(f"named_struct('scope', {scope_expr}, 'place', {place_expr})").alias(
        "parent"
    )


def _diff_nodes(expected: DataFrame, actual: DataFrame) -> DataFrame:
    details = F.struct(
        *(
            name
            for name in expected.columns
            if name not in (*NODE_KEY_COLUMNS, "parent")
        )
    )
    return (
        expected.select(*NODE_KEY_COLUMNS, details.alias("expected"))
        .join(
            actual.select(*NODE_KEY_COLUMNS, details.alias("actual")),
            NODE_KEY_COLUMNS,
            "full",
        )
        .filter("NOT (expected.digest <=> actual.digest)")
    )


def _classify_differences(records: DataFrame) -> DataFrame:
    return records.selectExpr(
        "scope AS file",
        "place AS offset",
        """CASE WHEN actual IS NULL THEN 'missing' WHEN NOT actual.is_readable THEN 'unreadable'
                WHEN expected IS NULL THEN 'unexpected' ELSE 'altered' END AS finding""",
        "expected.length AS expected_length",
        "actual.length AS actual_length",
        "coalesce(expected.record_id, actual.record_id) AS record_id",
        "coalesce(expected.url, actual.url) AS url",
    )
