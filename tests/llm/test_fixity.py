"""Tests for the Merkle tree fixity audit, using deliberately corrupted synthetic archives."""

import base64
import gzip
import hashlib

import pyarrow as pa
import pytest

from gatehouse.llm import fixity
from gatehouse.llm.__main__ import main
from gatehouse.llm.fixity import audit_folders, audit_replicas, read_replicas
from gatehouse.llm.warc import PagedFile, split_records
from tests.builders import create_df, collect_sorted_rows
from tests.llm.corpus import text, with_conflicting_columns

SCHEMA = "replica string, file string, offset bigint, content binary"


def make_warc_record(record_number: int, block: bytes | None = None) -> bytes:
    block = text(record_number, 400).encode() if block is None else block
    digest = base64.b32encode(hashlib.sha1(block).digest()).decode()
    header = f"WARC/1.0\r\nWARC-Record-ID: <r{record_number}>\r\nWARC-Block-Digest: sha1:{digest}\r\n"
    return (
        f"{header}Content-Length: {len(block)}\r\n\r\n".encode() + block + b"\r\n\r\n"
    )


def flip_bit(data: bytes) -> bytes:
    return data[:-20] + bytes([data[-20] ^ 1]) + data[-19:]


def collect_faults(audit_df):
    return collect_sorted_rows(
        audit_df.filter("fault IS NOT NULL"), "file", "replica", "fault", "record_id"
    )


def test_split_records_covers_every_byte_and_recovers_after_corruption():
    parts = [
        b"junk",
        make_warc_record(1, make_warc_record(9)),
        make_warc_record(2)[:200],
        flip_bit(make_warc_record(3)),
    ]
    parts += [gzip.compress(make_warc_record(4)), make_warc_record(5, b"")]
    content = b"".join(parts)
    records = list(split_records(content))
    assert [content[start:end] for start, end, *_ in records] == parts
    assert [(record_id, is_valid) for *_, record_id, is_valid in records] == [
        (None, False),
        ("<r1>", True),
        ("<r2>", False),
        ("<r3>", False),
        ("<r4>", True),
        ("<r5>", True),
    ]


def test_parses_headers_with_any_number_and_length_of_lines():
    extra_headers = b"".join(
        f"Note-{i}: {text(i, 30)}\r\n".encode() for i in range(1000)
    )
    long_header_record = make_warc_record(1).replace(
        b"Content-Length",
        extra_headers + b"Long: " + b"x" * 5_000_000 + b"\r\nContent-Length",
    )
    records = split_records(
        long_header_record
        + gzip.compress(long_header_record)
        + make_warc_record(2)[:40]
        + b"\r\n"
        + make_warc_record(3)
    )
    assert [record[3:] for record in records] == [
        ("<r1>", True),
        ("<r1>", True),
        (None, False),
        ("<r3>", True),
    ]


@pytest.mark.parametrize("split_bytes", [1, 7, 1000, 50_000])
def test_paged_file_splits_yield_each_record_exactly_once(split_bytes):
    long_header_record = make_warc_record(7).replace(
        b"Content-Length", b"Note: " + b"x" * 40_000 + b"\r\nContent-Length"
    )
    parts = [
        b"junk",
        make_warc_record(1, b"a" * 40_000),
        b"between",
        make_warc_record(2)[:200],
        gzip.compress(make_warc_record(3)),
        long_header_record,
    ]
    content = b"".join([*parts, b"tail"])
    paged_file = PagedFile(pa.BufferReader(content), page_bytes=4099)
    starts = range(0, len(content), split_bytes)
    records = [
        record
        for start in starts
        for record in split_records(paged_file, start, start + split_bytes)
    ]
    assert [record.digest for record in records] == [
        hashlib.sha256(part).digest() for part in [*parts, b"tail"]
    ]
    assert [record.record_id for record in records if record.sound] == [
        "<r1>",
        "<r3>",
        "<r7>",
    ]


def test_splitting_files_preserves_merkle_roots_and_faults(spark, tmp_path):
    nested_record = make_warc_record(
        1, b"".join([make_warc_record(8), gzip.compress(make_warc_record(9))] * 5)
    )
    parts = [
        nested_record,
        make_warc_record(2),
        b"junk",
        gzip.compress(make_warc_record(3)),
        make_warc_record(4),
        make_warc_record(5),
    ]
    folders = {replica: str(tmp_path / replica) for replica in "abc"}
    for replica, replica_parts in zip(
        "abc", (parts, [*parts[:4], flip_bit(parts[4]), parts[5]], parts[:5])
    ):
        (tmp_path / replica).mkdir()
        (tmp_path / replica / "50% done.warc").write_bytes(b"".join(replica_parts))
        (tmp_path / replica / "empty.warc").touch()
    audit_df = audit_folders(spark, folders, split_bytes=997)
    assert collect_faults(audit_df) == [
        ("50% done.warc", "b", "altered", "<r4>"),
        ("50% done.warc", "c", "missing", "<r5>"),
    ]
    assert collect_sorted_rows(audit_df) == collect_sorted_rows(
        audit_replicas(read_replicas(spark, folders), "abc")
    )


@pytest.mark.usefixtures("as_if_large")
def test_locates_every_fault_type_in_stored_files(spark, tmp_path):
    record1, record2, record3 = (make_warc_record(i) for i in (1, 2, 3))
    compressed = [gzip.compress(record) for record in (record1, record2, record3)]
    files = {
        "intact.warc": ([record1, record2], [record1, record2], [record1, record2]),
        "rot.warc": (
            [record1, record2],
            [record1, flip_bit(record2)],
            [record1, flip_bit(record2)],
        ),
        "rot.warc.gz": (
            compressed,
            compressed,
            [compressed[0], flip_bit(compressed[1]), compressed[2]],
        ),
        "gap.warc": (
            [record1, record3],
            [record1, record2, record3],
            [record1, record2, record3],
        ),
        "tail.warc": ([record1], [record1, record3], [record1]),
        "tie.warc": ([record1], [record2], [record3]),
        "lost.warc": ([record1], [record1]),
    }
    for name, versions in files.items():
        for replica, records in zip("abc", versions):
            (tmp_path / replica).mkdir(exist_ok=True)
            (tmp_path / replica / name).write_bytes(b"".join(records))
    audit_df = audit_replicas(
        read_replicas(spark, {replica: str(tmp_path / replica) for replica in "abc"}),
        "abc",
    )
    assert collect_faults(audit_df) == [
        ("gap.warc", "a", "missing", "<r2>"),
        ("gap.warc", "a", "moved", "<r3>"),
        ("lost.warc", "c", "missing", "<r1>"),
        ("rot.warc", "b", "altered", "<r2>"),
        ("rot.warc", "c", "altered", "<r2>"),
        ("rot.warc.gz", "c", "altered", "<r2>"),
        ("tail.warc", "b", "stray", "<r3>"),
        ("tie.warc", "a", "disputed", "<r1>"),
        ("tie.warc", "b", "disputed", "<r2>"),
        ("tie.warc", "c", "disputed", "<r3>"),
    ]
    assert collect_sorted_rows(
        audit_df.filter("file = 'rot.warc' AND replica = 'b'"), "offset", "length"
    ) == [(len(record1), len(record2))]
    assert (
        len(
            set(
                collect_sorted_rows(
                    audit_df.filter("file = 'intact.warc'"), "root", "n_records"
                )
            )
        )
        == 1
    )


@pytest.mark.parametrize("options", [[], ["--split-mb", "1"]])
def test_cli_distinguishes_same_named_files_by_relative_path(
    spark, tmp_path, output_dir, options
):
    root_a = tmp_path / "crawl"
    root_b = tmp_path / "off site" / "crawl"
    contents_by_root = {
        root_a: [make_warc_record(1), make_warc_record(2)],
        root_b: [make_warc_record(1), flip_bit(make_warc_record(2))],
    }
    for root, contents in contents_by_root.items():
        for segment, content in enumerate(contents):
            (root / f"segments/{segment}").mkdir(parents=True)
            (root / f"segments/{segment}/part.warc").write_bytes(content)
    replica_args = ["--replica", "a", str(root_a), "--replica", "b", f"{root_b}/"]
    main(["audit_archives", *replica_args, *options, "--output", output_dir])
    assert collect_sorted_rows(
        spark.read.parquet(output_dir), "file", "replica", "fault"
    ) == [
        ("segments/0/part.warc", "a", None),
        ("segments/0/part.warc", "b", None),
        ("segments/1/part.warc", "a", None),
        ("segments/1/part.warc", "b", "altered"),
    ]


def test_searches_only_mismatched_subtree_of_large_file(spark, monkeypatch):
    records = [make_warc_record(i) for i in range(2000)]
    head = b"".join(records[:700])
    tail = b"".join(records[700:])
    corrupted = b"".join([*records[:1500], flip_bit(records[1500]), *records[1501:]])
    searched_row_counts = []
    original_name_faults = fixity._name_faults
    monkeypatch.setattr(
        fixity,
        "_name_faults",
        lambda *args: searched_row_counts.append(args[0].count())
        or original_name_faults(*args),
    )
    rows = [("a", "f", 0, head), ("a", "f", len(head), tail), ("b", "f", 0, corrupted)]
    assert collect_faults(audit_replicas(create_df(spark, SCHEMA, rows), "ab")) == [
        ("f", "b", "altered", "<r1500>")
    ]
    assert searched_row_counts[0] < 60


def test_handles_edge_case_rows(spark):
    corrupted = flip_bit(make_warc_record(1))
    rows = [
        ("a", "f", None, corrupted),
        ("b", "f", 0, corrupted),
        ("b", "f", 0, corrupted),
        ("a", "empty", 0, b""),
    ]
    rows += [
        ("b", "empty", 0, None),
        (None, "f", 0, b"x"),
        ("unnamed", "f", 0, b"x"),
        ("a", None, 0, b"x"),
    ]
    audit_df = audit_replicas(
        with_conflicting_columns(create_df(spark, SCHEMA, rows), "digest", "fault"),
        "ab",
    )
    assert collect_sorted_rows(
        audit_df, "file", "replica", "n_records", "n_unsound", "fault"
    ) == [
        ("f", "a", 1, 1, None),
        ("f", "b", 1, 1, None),
    ]
    assert collect_sorted_rows(audit_replicas(create_df(spark, SCHEMA, []), "ab")) == []
