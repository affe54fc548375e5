"""Tests for WARC round trips and record recovery from deliberately corrupted files."""

import gzip
from hashlib import sha1
from itertools import accumulate, pairwise
from random import Random

import pytest

from tests.llm.corpus import prose
from tillwise.llm.warc import (
    archive_pages,
    split_records_and_gaps,
    scan_archives,
    write_archives,
)
from tillwise.llm.warc_format import Gap, Record, encode_record, scan_records

PAGES_SCHEMA = "page_id long, url string, html string"


def record(record_id: int, block: bytes) -> bytes:
    return encode_record(
        {
            "WARC-Type": "resource",
            "WARC-Record-ID": f"<urn:{record_id}>",
            "WARC-Date": "2026",
        },
        block,
    )


def read(content: bytes, max_bytes: int = 1 << 24) -> list[Record | Gap]:
    return list(
        scan_records(
            lambda count, offset: content[offset : offset + count],
            len(content),
            max_bytes,
        )
    )


@pytest.mark.parametrize("pack", [bytes, gzip.compress])
@pytest.mark.parametrize("damage", ["flip", "cut", "insert"])
def test_corruption_drops_only_affected_record(pack, damage):
    rng = Random(12)
    blocks = [
        f"{prose(rng, 30)} WARC/1.1\r\n\r\n".encode() + b"\x1f\x8b\x08"
        for _ in range(5)
    ]
    members = [pack(record(i, block)) for i, block in enumerate(blocks)]
    archive = b"".join(members)
    end_offsets = list(accumulate(map(len, members)))
    for offset in range(0, len(archive), 7):
        corrupt_index = sum(end <= offset for end in end_offsets)
        suffixes = {
            "flip": bytes([archive[offset] ^ 0x55]) + archive[offset + 1 :],
            "cut": archive[end_offsets[corrupt_index] :],
            "insert": b"?" * 9,
        }
        content = (
            archive[:offset]
            + suffixes[damage]
            + (archive[offset:] if damage == "insert" else b"")
        )
        entries = read(content)
        recovered_blocks = [
            entry.block for entry in entries if isinstance(entry, Record)
        ]
        assert recovered_blocks in (
            blocks,
            blocks[:corrupt_index] + blocks[corrupt_index + 1 :],
        )
        assert (entries[0].start, entries[-1].end) == (0, len(content))
        assert all(
            previous.end == current.start for previous, current in pairwise(entries)
        )


def test_handles_long_gaps_multi_record_members_and_decompression_bombs():
    small_record = record(1, b"small")
    padding = b"\0" * (5 * 2**20 - 4)
    assert read(padding + small_record)[0] == (0, len(padding), "no version line")
    assert [
        type(entry)
        for entry in read(gzip.compress(small_record + b"junk" + small_record))
    ] == [Record, Gap, Record]
    gap, valid_record = read(
        gzip.compress(record(2, padding)) + gzip.compress(small_record), max_bytes=2**20
    )
    assert (gap.damage, valid_record.block) == ("oversized", b"small")
    assert read(b"") == []


def test_pages_round_trip_with_large_duplicates_as_revisits(spark, tmp_path):
    htmls = [
        "é" * 500,
        "é" * 500,
        "a" * 999,
        "a" * 999,
        None,
        "",
        "x\r\n\r\nWARC/1.1\r\n" * 400_000,
        "é" * 500,
    ]
    urls = [None, "http://example.org/ü \r\nWARC-Type: forged"] * 4
    pages = spark.createDataFrame(
        zip(range(-1, 7), urls, htmls), PAGES_SCHEMA
    ).selectExpr("*", "1 AS digest")
    pages.write.parquet(str(tmp_path / "pages.parquet"))
    payloads = [(html or "").encode() for html in htmls]
    assert sorted(archive_pages(spark, str(tmp_path)).collect()) == [
        (
            page_id,
            len(payload),
            sha1(payload).hexdigest(),
            *(("revisit", 6) if page_id < 1 else ("response", None)),
        )
        for page_id, payload in enumerate(payloads, -1)
    ]


@pytest.mark.parametrize("compress", [True, False])
def test_recovers_records_from_corrupt_archive_and_logs_gap(
    spark, tmp_path, caplog, compress
):
    rows = [
        (page_id, "http://example.org", prose(Random(1), 400)[page_id or 0 :])
        for page_id in (1, 2, 2, None, 3)
    ]
    archive_dir = tmp_path / "crawl 1"
    manifest_df = write_archives(
        spark.createDataFrame(rows, PAGES_SCHEMA), str(archive_dir), compress=compress
    )
    assert sum(row.records for row in manifest_df.collect()) == 5
    archive_path = min(archive_dir.glob("*.warc*"))
    archive_path.write_bytes(
        archive_path.read_bytes()[:600] + b"damage" + archive_path.read_bytes()[606:]
    )

    records, gaps = split_records_and_gaps(scan_archives(spark, str(archive_dir)))
    payloads = [row.payload.decode() for row in records.collect()]
    assert len(payloads) == 4 and set(payloads) <= {html for _, _, html in rows}
    assert [
        (row.file.endswith(archive_path.name), row.start) for row in gaps.collect()
    ] == [(True, 0)]
    assert "in 1 gaps" in caplog.text
    with pytest.raises(FileExistsError):
        write_archives(spark.createDataFrame(rows, PAGES_SCHEMA), str(archive_dir))


def test_empty_input_produces_no_records(spark, tmp_path):
    spark.createDataFrame([], PAGES_SCHEMA).write.parquet(
        str(tmp_path / "pages.parquet")
    )
    assert archive_pages(spark, str(tmp_path)).collect() == []


def test_split_scan_matches_whole_file_scan(spark, tmp_path):
    rng = Random(17)
    inner_archive = b"".join(record(100 + i, b"inner") for i in range(12))
    blocks = [
        inner_archive if i % 7 == 3 else prose(rng, 40).encode() for i in range(20)
    ]
    for name, pack in {
        "plain.warc": bytes,
        "stored.warc.gz": lambda data: gzip.compress(data, 0),
    }.items():
        members = [pack(record(i, block)) for i, block in enumerate(blocks)]
        members[0], members[8], members[19] = b"junk", b"?" * 2000, members[19][:-30]
        (tmp_path / name).write_bytes(b"".join(members))

    unsplit_entries = sorted(scan_archives(spark, str(tmp_path)).collect())
    assert [entry.damage is None for entry in unsplit_entries] == [
        i not in (0, 8, 19) for i in range(20)
    ] * 2
    for split_bytes in (97, unsplit_entries[1].end):
        assert (
            sorted(
                scan_archives(spark, str(tmp_path), split_bytes=split_bytes).collect()
            )
            == unsplit_entries
        )
