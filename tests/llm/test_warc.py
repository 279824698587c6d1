from __future__ import annotations

import base64
import gzip
import hashlib
from collections import Counter

import pytest
from pyspark.errors import PythonException

from orderloom.llm.warc import (
    list_archives,
    read_chunks,
    resolve_records,
    write_archives,
)
from tests.llm.corpus import count_value_combinations, create_dataframe, generate_text

PAGE_SCHEMA = "page_id long, url string, html string"


def digest(content):
    return hashlib.sha256(content).hexdigest()


def make_resource_record(body, extra_headers=""):
    header = f"WARC/1.1\r\nWARC-Type: resource\r\n{extra_headers}Content-Length: {len(body)}\r\n\r\n"
    return f"{header}{body}\r\n\r\n".encode()


def test_pages_round_trip_as_response_and_revisit_records(spark, tmp_path):
    # Synthetic payload that mimics a WARC record boundary.
    fake_boundary = "\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n"
    rows = [
        (7, "http://a.example/7", "é" * 50, 3),
        (3, "http://a.example/3", "é" * 50, None),
        (3, "http://a.example/3", "é" * 50, None),
        (None, None, "é" * 50, 3),
        (8, "http://a.example/8", "x" * 99, None),
        (9, "http://a.example/9", "x" * 99, None),
        (10, "http://a.example/a b\r\nWARC-Type: revisit", fake_boundary, None),
        (11, None, None, None),
        (12, "", "", None),
    ]
    pages_df = create_dataframe(spark, rows, PAGE_SCHEMA).selectExpr(
        "*", "1 AS digest", "2 AS original"
    )
    archives_df = write_archives(pages_df, f"{tmp_path}/with blank")
    payloads = [(html or "").encode() for _, _, html, _ in rows]
    assert count_value_combinations(
        resolve_records(read_chunks(archives_df)).drop("url"), "*"
    ) == Counter(
        (
            page_id,
            len(payload),
            digest(payload),
            "revisit" if original_id else "response",
            original_id,
        )
        for (page_id, *_, original_id), payload in zip(rows, payloads)
    )
    archive_bytes = b"".join(
        gzip.decompress(path.read_bytes()) for path in tmp_path.glob("*/*.warc.gz")
    )
    assert archive_bytes.count(payloads[0]) == 2
    with pytest.raises(FileExistsError):
        write_archives(pages_df, f"{tmp_path}/with blank")


def test_reads_large_payload_in_chunks_with_cumulative_digests(spark, tmp_path):
    html = generate_text(1, 400_000)
    write_archives(
        create_dataframe(spark, [(1, "http://a.example", html)], PAGE_SCHEMA),
        f"{tmp_path}/out",
    )
    chunks_df = read_chunks(
        list_archives(spark, f"{tmp_path}/out"), chunk_bytes=100_000
    )
    reassembled = b""
    for chunk_no, chunk in enumerate(chunks_df.orderBy("chunk_no").collect()):
        reassembled += chunk.payload
        assert len(chunk.payload) <= 100_000
        assert (chunk.chunk_no, chunk.bytes_so_far) == (chunk_no, len(reassembled))
        assert chunk.digest_so_far == digest(reassembled)
        assert chunk.is_last == (len(reassembled) == len(html.encode()))
    assert reassembled.decode() == html
    assert chunk.headers["warc-payload-digest"] == f"sha256:{chunk.digest_so_far}"
    assert chunk.digest_matches


@pytest.mark.parametrize("name", ["cut.warc", "cut.warc.gz"])
def test_truncated_archive_raises_or_reports_error(spark, tmp_path, name):
    # Synthetic archive, deliberately truncated in its second record.
    record = b"WARC/1.0\r\nwarc-type: resource\r\nContent-Length: 4\r\n\r\nbody\r\n\r\n"
    content = record + record[:-6]
    (tmp_path / name).write_bytes(
        gzip.compress(content) if name.endswith(".gz") else content
    )
    archives_df = list_archives(spark, str(tmp_path))
    assert set(
        count_value_combinations(
            read_chunks(archives_df, strict=False), "string(payload)", "fault"
        )
    ) == {
        ("body", None),
        (None, "The archive ends within a record"),
    }
    with pytest.raises(PythonException, match="ends within a record"):
        read_chunks(archives_df).collect()


@pytest.mark.parametrize("tail", [b"", b"\xff" * 40], ids=["cut off", "garbled"])
def test_recovers_all_records_before_corrupt_gzip_member(spark, tmp_path, tail):
    # Synthetic archive, deliberately corrupted after the gzip header of its last member.
    *valid_members, last_member = (
        gzip.compress(make_resource_record(f"body {i}")) for i in range(51)
    )
    (tmp_path / "damaged.warc.gz").write_bytes(
        b"".join(valid_members) + last_member[:10] + tail
    )
    chunks_df = read_chunks(list_archives(spark, str(tmp_path)), strict=False)
    assert count_value_combinations(
        chunks_df, "string(payload)", "isnull(fault)"
    ) == Counter([*((f"body {i}", True) for i in range(50)), (None, False)])


def test_validates_payloads_against_declared_digests(spark, tmp_path):
    # Synthetic records. "edited" deliberately declares the digest of "intact".
    sha1 = f"sha1:{base64.b32encode(hashlib.sha1(b'intact').digest()).decode()}"
    declared_digests = {
        "intact": sha1,
        "edited": sha1,
        "in hex": f"SHA256:{digest(b'in hex')}",
        "other": "x",
    }
    records = [
        make_resource_record(body, f"WARC-Payload-Digest: {value}\r\n")
        for body, value in declared_digests.items()
    ]
    (tmp_path / "stated.warc").write_bytes(
        b"".join([*records, make_resource_record("plain")])
    )
    chunks = read_chunks(list_archives(spark, str(tmp_path)), chunk_bytes=4).collect()
    assert [row.digest_matches for row in chunks if row.is_last] == [
        True,
        False,
        True,
        None,
        None,
    ]
    assert {row.digest_matches for row in chunks if not row.is_last} == {None}


def test_empty_input_produces_no_archives(spark, tmp_path):
    archives_df = write_archives(
        create_dataframe(spark, [], PAGE_SCHEMA), str(tmp_path)
    )
    assert resolve_records(read_chunks(archives_df)).collect() == []
