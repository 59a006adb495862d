"""Tests that fixity audits locate corruption deliberately injected into synthetic archives."""

import gzip
import random
import shutil
from datetime import UTC, datetime
from itertools import accumulate

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from plangap.llm.fixity import (
    RANGE_BYTES,
    audit_replicas,
    compare_trees,
    hash_replica,
    iter_merkle_nodes,
)
from plangap.llm.warc import WarcFile, build_resource_record, write_warc
from tests.compare import collect_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, table

PAGE_SCHEMA = "page_id long, url string, html string"
CAPTURED_AT = datetime(2025, 5, 1, tzinfo=UTC)


def record(number: int, content: bytes | None = None) -> bytes:
    content = random.Random(number).randbytes(9000) if content is None else content
    return build_resource_record(
        f"{number:08}", b"http://a.org/%d" % number, "2025-05-01", content
    )


def open_warc_bytes(content: bytes, is_gzipped: bool = False) -> WarcFile:
    return WarcFile(pa.BufferReader(content), is_gzipped)


def store(base_dir, **replicas: dict[str, list[bytes]]) -> dict[str, str]:
    for replica, files in replicas.items():
        for name, records in files.items():
            (base_dir / replica / name).parent.mkdir(parents=True, exist_ok=True)
            (base_dir / replica / name).write_bytes(b"".join(records))
    return {replica: str(base_dir / replica) for replica in replicas}


@pytest.mark.parametrize("pack", [bytes, gzip.compress], ids=["plain", "gzipped"])
def test_spans_cover_every_byte_and_resume_after_corruption(pack):
    nested = record(2, record(9))
    huge = record(3, random.Random(0).randbytes(5 * 2**20))
    parts = [
        pack(record(0, b"")),
        b"\0" * 9 + pack(record(1))[9:],
        pack(nested),
        pack(huge),
    ]
    parts.append(pack(record(4))[:-20])
    spans = list(open_warc_bytes(b"".join(parts), pack is gzip.compress).spans())
    assert [span.length for span in spans] == list(map(len, parts))
    assert [span.is_record for span in spans] == [True, False, True, True, False]
    assert spans[2].target_uri == "http://a.org/2"


def test_bit_flip_changes_one_merkle_node_per_level():
    content = bytearray(b"".join(map(record, range(300))))
    original_nodes = set(iter_merkle_nodes(open_warc_bytes(bytes(content))))
    content[2_000_000] ^= 1
    changed_nodes = (
        set(iter_merkle_nodes(open_warc_bytes(bytes(content)))) - original_nodes
    )
    assert sorted(node.level for node in changed_nodes) == list(
        range(len(RANGE_BYTES) + 1)
    )


def test_audit_locates_each_fault_type_in_correct_replica(spark, tmp_path):
    records = [record(n) for n in range(100, 300)]
    gzipped = [gzip.compress(record_bytes, mtime=0) for record_bytes in records[:20]]
    intact_files = {
        "a.warc": records,
        "sub dir/b%20.warc.gz": gzipped,
        "c.warc": records[:1],
        "d.warc": records,
    }
    swapped = [*records[:150], records[151], records[150], *records[152:-1]]
    corrupted = [*gzipped[:7], gzipped[7][:-1] + b"?", *gzipped[8:]]
    replicas = store(
        tmp_path,
        first=intact_files | {"a.warc": swapped, "sub dir/b%20.warc.gz": corrupted},
        second=intact_files | {"c.warc": [], "sub dir/b%20.warc.gz": corrupted},
        third=intact_files | {"c.warc": records[:2]},
    )
    offsets, gzip_offsets = (
        list(accumulate(map(len, parts), initial=0)) for parts in (records, gzipped)
    )
    columns = "replica", "file", "offset", "problem", "target_uri", "repair_from"
    assert sorted(collect_rows(audit_replicas(spark, replicas), *columns)) == [
        ("first", "a.warc", offsets[150], "altered", "http://a.org/250", "second"),
        ("first", "a.warc", offsets[151], "altered", "http://a.org/251", "second"),
        ("first", "a.warc", offsets[199], "missing", "http://a.org/299", "second"),
        (
            "first",
            "sub dir/b%20.warc.gz",
            gzip_offsets[7],
            "corrupt",
            "http://a.org/107",
            "third",
        ),
        ("second", "c.warc", 0, "missing", "http://a.org/100", "first"),
        (
            "second",
            "sub dir/b%20.warc.gz",
            gzip_offsets[7],
            "corrupt",
            "http://a.org/107",
            "third",
        ),
        ("third", "c.warc", offsets[1], "unexpected", "http://a.org/101", "first"),
    ]


def test_audit_distinguishes_corruption_from_shifted_records(spark, tmp_path):
    records = [record(n, b"x" * (5000 + 7 * n)) for n in range(100)]
    replicas = store(
        tmp_path,
        first={
            "a.warc": [*records[:10], b"stray bytes", *records[10:]],
            "b.warc": records,
        },
        second={"a.warc": records, "b.warc": [*records[:40], *records[41:]]},
        third={"a.warc": records, "b.warc": records},
    )
    offsets = list(accumulate(map(len, records), initial=0))
    faults = audit_replicas(spark, replicas).collect()
    assert sorted(
        (r.replica, r.file, r.offset, r.problem) for r in faults if not r.only_moved
    ) == [
        ("first", "a.warc", offsets[10], "corrupt"),
        ("second", "b.warc", offsets[40], "altered"),
    ]
    assert {(r.file, r.target_uri) for r in faults if r.only_moved} == {
        (name, f"http://a.org/{n}")
        for name, first_shifted in (("a.warc", 10), ("b.warc", 41))
        for n in range(first_shifted, 100)
    }


def test_missing_duplicate_record_is_not_reported_as_moved(spark, tmp_path):
    replicas = store(
        tmp_path, whole={"a.warc": [record(1)] * 2}, cut={"a.warc": [record(1)]}
    )
    faults = collect_rows(
        audit_replicas(spark, replicas), "replica", "problem", "only_moved"
    )
    assert faults == [("cut", "missing", False)]


def test_skips_records_under_matching_merkle_nodes(spark, tmp_path):
    tree_df = hash_replica(spark, store(tmp_path, only={"a.warc": [record(1)]})["only"])
    tampered_df = tree_df.withColumn("digest", F.expr("if(level = 0, X'00', digest)"))
    assert compare_trees({"one": tree_df, "other": tampered_df}).count() == 0


def test_edge_case_pages_are_written_as_valid_gzip_records(spark, tmp_path):
    pages = [(n, f"http://a.org/{n}", html) for n, html in enumerate(EDGE_CASE_TEXTS)]
    pages += [
        (None, None, "\r\n\r\nWARC/1.1"),
        *[(99, "http://a.org/x y\r\nEvil: 1", "twice")] * 2,
    ]
    index = write_warc(
        table(spark, pages, PAGE_SCHEMA), str(tmp_path / "a"), CAPTURED_AT
    ).collect()
    actual = []
    for page_id, name, offset, length in index:
        record_bytes = gzip.decompress(
            (tmp_path / "a" / name).read_bytes()[offset : offset + length]
        )
        header, _, content = record_bytes.partition(b"\r\n\r\n")
        assert (
            b"\nEvil" not in header
            and b"Content-Length: %d" % (len(content) - 4) in header
        )
        actual.append((page_id, content[:-4].decode()))
    assert sorted(actual, key=str) == sorted(
        ((n, html or "") for n, _, html in pages), key=str
    )

    shutil.copytree(
        tmp_path / "a", tmp_path / "b", ignore=shutil.ignore_patterns(index[0].file)
    )
    faults_df = audit_replicas(spark, {name: str(tmp_path / name) for name in "ba"})
    expected_faults = [
        ("b", "missing", row.offset) for row in index if row.file == index[0].file
    ]
    assert sorted(collect_rows(faults_df, "replica", "problem", "offset")) == sorted(
        expected_faults
    )


def test_empty_archive_has_no_faults(spark, output_dir):
    assert (
        write_warc(table(spark, [], PAGE_SCHEMA), output_dir, CAPTURED_AT).count() == 0
    )
    assert audit_replicas(spark, {"one": output_dir, "other": output_dir}).count() == 0
