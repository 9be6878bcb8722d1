"""Tests for WARC round trips and corruption audits. All pages and corruption are synthetic."""

import gzip
import random
import re
import shutil
from datetime import UTC, datetime

import pytest

from rankloom.llm import fixity
from rankloom.llm.files import SharedFolder
from rankloom.llm.fixity import MerkleTree, audit_replicas, build_merkle_tree
from rankloom.llm.warc import read_pages, read_warc, write_warc
from rankloom.session import create_local_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    get_physical_plan,
    random_text,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows

PAGES_SCHEMA = "page_id bigint, url string, html string"
NOON = datetime(2024, 5, 6, 12, tzinfo=UTC)


def make_warc_record(record_id, body, record_type="resource"):
    header = (
        f"WARC/1.0\r\nwarc-type: {record_type}\r\nWARC-Record-ID: <urn:test:{record_id}>\r\n"
        f"WARC-Target-URI: http://a.test/{record_id}\r\nContent-Length: {len(body)}\r\n\r\n"
    )
    return header.encode() + body + b"\r\n\r\n"


def write_archive(folder, files):
    for name, records in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(b"".join(records))
    return str(folder)


def flip_bit(content, offset):
    return content[:offset] + bytes([content[offset] ^ 1]) + content[offset + 1 :]


@pytest.mark.parametrize("compress", [True, False])
def test_edge_case_pages_round_trip(spark, tmp_path, compress):
    bodies = [
        *EDGE_CASE_TEXTS,
        random_text(1, 250_000),
        make_warc_record(1, b"a record within a page").decode(),
    ]
    rows = [
        (page_id, f"http://a.test/{page_id}", body)
        for page_id, body in enumerate(bodies)
    ]
    rows += [
        rows[4],
        (None, None, "no url"),
        (1, "http://a.test/x y\r\nEvil: 1", "odd url"),
    ]
    pages_df = with_conflicting_columns(create_local_df(spark, rows, PAGES_SCHEMA))
    path = f"{tmp_path}/a b"
    write_warc(pages_df, path, NOON, compress=compress)
    expected = [(url or "", body or "") for _, url, body in rows[:-1]]
    expected.append(("http://a.test/x%20y%0D%0AEvil:%201", "odd url"))
    assert collect_sorted_rows(read_pages(spark, path).select("url", "html")) == sorted(
        expected
    )
    content = min((tmp_path / "a b").iterdir()).read_bytes()
    content = gzip.decompress(content) if compress else content
    assert (
        content.startswith(b"WARC/1.1\r\n")
        and b"WARC-Date: 2024-05-06T12:00:00Z" in content
    )
    with pytest.raises(FileExistsError):
        write_warc(pages_df, path, NOON)


def test_reader_recovers_from_corruption_and_accounts_for_every_byte(spark, tmp_path):
    response = make_warc_record(
        1, b"HTTP/1.1 200 OK\r\nServer: x\r\n\r\n<p>\r\n\r\n</p>", "response"
    )
    wrong_length = make_warc_record(2, b"abc").replace(b": 3", b": 9")
    uncompressed = [
        b"junk",
        response,
        wrong_length,
        make_warc_record(3, b"c"),
        b"WARC/1.",
    ]
    compressed = [
        gzip.compress(make_warc_record(record_id, b"x")) for record_id in (4, 5, 6)
    ]
    files = {
        "a.warc": uncompressed,
        "b.warc.gz": [flip_bit(compressed[0], 30), compressed[1], compressed[2][:-3]],
    }
    path = write_archive(
        tmp_path, files | {"empty.warc": [], "notes.txt": [b"no archive"]}
    )
    assert collect_sorted_rows(
        read_warc(spark, path).select("file", "offset", "length", "is_readable")
    ) == [
        (name, sum(map(len, chunks[:i])), len(chunk), i % 2 == 1)
        for name, chunks in files.items()
        for i, chunk in enumerate(chunks)
    ]
    assert [row[3] for row in collect_sorted_rows(read_pages(spark, path))] == [
        "<p>\r\n\r\n</p>",
        "c",
        "x",
    ]


@pytest.mark.parametrize("split_bytes", [230, 900])
def test_splitting_large_file_across_tasks_returns_same_rows(
    spark, tmp_path, split_bytes
):
    def build_chunks(encode):
        inner = b"".join(
            encode(make_warc_record(record_id, b"inner"))
            for record_id in range(100, 108)
        )
        outer = [
            encode(make_warc_record(record_id, b"outer" * record_id))
            for record_id in range(6)
        ]
        corrupted = [flip_bit(outer[3], 1), b"junk" * 200]
        return [
            b"junk",
            *outer[:3],
            encode(make_warc_record(9, inner)),
            *corrupted,
            *outer[4:],
            outer[0][:-5],
        ]

    # At compression level 0, the gzip members of a nested archive appear verbatim in the outer file.
    files = {
        "a.warc": build_chunks(bytes),
        "b.warc.gz": build_chunks(lambda record: gzip.compress(record, 0)),
    }
    path = write_archive(tmp_path, files | {"small.warc": [make_warc_record(1, b"")]})
    unsplit_df = read_warc(spark, path)
    split_df = read_warc(spark, path, split_bytes=split_bytes)
    assert collect_sorted_rows(split_df.drop("headers")) == collect_sorted_rows(
        unsplit_df.drop("headers")
    )
    record_partitions = (
        split_df.filter("is_readable")
        .selectExpr("file", "spark_partition_id()")
        .collect()
    )
    assert len(record_partitions) == 13
    assert all(
        len({partition for file, partition in record_partitions if file == name}) > 1
        for name in files
    )


def test_failed_write_leaves_no_file_and_retry_overwrites(spark, tmp_path):
    folder = SharedFolder.at(spark, str(tmp_path))
    with pytest.raises(InterruptedError), folder.create("a.warc") as stream:
        stream.write(b"half")
        raise InterruptedError
    assert folder.names() == []
    for _ in range(2):
        with folder.create("a.warc") as stream:
            stream.write(b"whole")
    assert folder.sizes() == {"a.warc": 5}


def test_audit_reports_exactly_the_mismatched_records(spark, tmp_path, monkeypatch):
    records = [
        make_warc_record(record_id, random.Random(record_id).randbytes(9000))
        for record_id in range(40)
    ]
    compressed = list(map(gzip.compress, records))
    files = {
        "a.warc": records,
        "deep/_b.warc.gz": compressed,
        "same.warc": records,
        "lost.warc": records[:1],
    }
    expected = build_merkle_tree(
        spark, write_archive(tmp_path / "original", files), f"{tmp_path}/tree"
    )
    corrupted_files = {
        "a.warc": [*records[:20], flip_bit(records[20], 500), *records[21:39]],
        "deep/_b.warc.gz": [
            *compressed[:7],
            flip_bit(compressed[7], 500),
            *compressed[8:],
        ],
        "same.warc": records,
        "new.warc": records[1:2],
    }
    actual = build_merkle_tree(
        spark, write_archive(tmp_path / "replica", corrupted_files), f"{tmp_path}/other"
    )
    materialized_dfs = []
    original_materialize = fixity.materialize
    monkeypatch.setattr(
        fixity,
        "materialize",
        lambda *args: materialized_dfs.append(args[0]) or original_materialize(*args),
    )
    assert collect_sorted_rows(
        audit_replicas(expected, actual).select(
            "file", "offset", "finding", "record_id"
        )
    ) == [
        ("a.warc", sum(map(len, records[:20])), "altered", "<urn:test:20>"),
        ("a.warc", sum(map(len, records[:39])), "missing", "<urn:test:39>"),
        (
            "deep/_b.warc.gz",
            sum(map(len, compressed[:7])),
            "unreadable",
            "<urn:test:7>",
        ),
        ("lost.warc", 0, "missing", "<urn:test:0>"),
        ("new.warc", 0, "unexpected", "<urn:test:1>"),
    ]
    pushed_filters = re.findall(
        r"PushedFilters: \[In\(shelf, \[([\d,]+)\]",
        get_physical_plan(materialized_dfs[-1]),
    )
    assert [len(filter_values.split(",")) for filter_values in pushed_filters] == [4, 4]

    shutil.copytree(tmp_path / "original", tmp_path / "copy")
    identical_tree = build_merkle_tree(spark, f"{tmp_path}/copy", f"{tmp_path}/third")
    assert identical_tree.root() == expected.root() != actual.root()
    tables_read = set()
    original_table = MerkleTree.table
    monkeypatch.setattr(
        MerkleTree,
        "table",
        lambda *args: tables_read.add(args[1]) or original_table(*args),
    )
    assert (
        audit_replicas(expected, identical_tree).isEmpty()
        and "shelves" not in tables_read
    )


def test_empty_archive_has_no_merkle_root(spark, tmp_path):
    write_warc(create_local_df(spark, [], PAGES_SCHEMA), f"{tmp_path}/archive", NOON)
    tree = build_merkle_tree(spark, f"{tmp_path}/archive", f"{tmp_path}/tree")
    assert tree.root() is None and audit_replicas(tree, tree).isEmpty()
