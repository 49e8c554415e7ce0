import hashlib
import io
import struct
from datetime import datetime

import pytest
import zstandard
from pyspark.errors import PythonException

from doorstep.llm.queries import archived_pages
from doorstep.llm.warc import read_archives, write_archives
from doorstep.llm.warc_format import read_records
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    to_multiset,
    create_df,
    generate_text,
    run_reference_sql,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, sample_dir

PAGES_SCHEMA = "page_id long, url string, html string"
NOON = datetime(2024, 5, 1, 12)


def record(block, length=None):
    """Build a raw WARC record so the reader can be tested independently of the writer."""
    header = "WARC/1.0\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:x>\r\nWARC-Date: 2024\r\n"
    header += f"Note: folded\r\n line\r\ncontent-length: {length or len(block)}\r\n\r\n"
    return header.encode() + block + b"\r\n\r\n"


def frame_of(content, dictionary=None):
    return zstandard.ZstdCompressor(dict_data=dictionary, write_checksum=True).compress(
        content
    )


def make_skippable_frame(magic_variant, content):
    return struct.pack("<II", 0x184D2A50 + magic_variant, len(content)) + content


@pytest.mark.parametrize("pack", [bytes, frame_of])
def test_reads_archive_with_raw_or_compressed_dictionary(pack):
    blocks = [generate_text(50, n).encode() for n in range(200)]
    dictionary = zstandard.train_dictionary(4096, [record(block) for block in blocks])
    frames = [frame_of(record(block), dictionary) for block in blocks]
    content = b"".join(
        [frames[0], make_skippable_frame(0, b"an extension"), *frames[1:]]
    )
    archive = make_skippable_frame(0xD, pack(dictionary.as_bytes())) + content

    records = list(read_records(io.BytesIO(archive)))
    assert [rec.block for rec in records] == blocks
    assert [archive[rec.offset :][: rec.stored_bytes] for rec in records] == frames
    assert records[0].headers["note"] == "folded line"
    assert all(rec.error for rec in read_records(io.BytesIO(content)))


# Deliberately corrupt frames, keyed by a substring of the expected error message.
CORRUPT_ARCHIVES = {
    "content-length is 3": frame_of(record(b"four", length=3)),
    "content-length is four": frame_of(record(b"four", length="four")),
    "content-length is 1": frame_of(record(b"a") + record(b"b")),
    "missing: warc-date": frame_of(record(b"").replace(b"WARC-Date", b"Date")),
    "version": frame_of(record(b"").replace(b"1.0", b"9.9")),
    "no colon": frame_of(record(b"").replace(b"Note:", b"Note")),
    "blank line": frame_of(record(b"abcd")[:-2]),
    "digest": frame_of(
        record(b"").replace(b"Note", b"WARC-Block-Digest: sha1:" + b"A" * 32 + b"\r\nN")
    ),
    "checksum": frame_of(record(b"x"))[:-1] + b"?",
    "larger than": frame_of(record(b"x" * 5000)),
    "Unknown frame": b"no frame at all" * 5000,
}


@pytest.mark.parametrize("fault", CORRUPT_ARCHIVES)
def test_reader_reports_corrupt_frame_and_continues(fault):
    archive = (
        frame_of(record(b"before"))
        + CORRUPT_ARCHIVES[fault]
        + frame_of(record(b"after"))
    )
    before, corrupt, after = read_records(io.BytesIO(archive), max_record_bytes=1000)
    assert (before.block, after.block) == (
        b"before",
        b"after",
    ) and fault in corrupt.error


def test_truncated_file_raises_if_strict_or_returns_error_row(spark, tmp_path):
    (tmp_path / "a.warc.zst").write_bytes(
        frame_of(record(b"whole")) + frame_of(record(b"cut"))[:-9]
    )
    permissive_df = read_archives(spark, str(tmp_path), strict=False).select(
        "payload", "error"
    )
    assert permissive_df.collect() == [(b"whole", None), (None, "the frame is cut off")]
    with pytest.raises(PythonException, match="a.warc.zst at byte"):
        read_archives(spark, str(tmp_path)).collect()


def test_edge_case_pages_round_trip_and_duplicates_become_revisit_records(
    spark, tmp_path
):
    duplicate_html, small_html = "é" * 500, "x" * 999
    htmls = [
        *EDGE_CASE_TEXTS,
        "WARC/1.1\r\n\r\n",
        generate_text(500_000, 0),
        *[generate_text(99, n) for n in range(200)],
    ]
    pages = [(100 + n, f"http://example.com/{n}", html) for n, html in enumerate(htmls)]
    pages += [
        (n, "http://example.com/\r\nPage-Id: 0 é", duplicate_html)
        for n in (None, -1, 7, 7, 3, 3)
    ]
    pages += [(8, None, small_html), (9, "", small_html)]
    output_dir = tmp_path / "odd [name] 100%"
    pages_df = with_conflicting_columns(
        create_df(spark, pages, PAGES_SCHEMA), "payload digest salt original"
    )
    write_archives(pages_df, str(output_dir), NOON, archive_bytes=100_000)

    def build_expected_row(page_id, html):
        payload = (html or "").encode()
        metadata = page_id, len(payload), hashlib.sha1(payload).hexdigest()
        is_revisit = html == duplicate_html and page_id != 7
        return (
            (*metadata, "revisit", None)
            if is_revisit
            else (*metadata, "response", payload)
        )

    records_df = read_archives(spark, str(output_dir))
    columns = "payload_bytes", "payload_digest", "record_type", "payload"
    actual_df = records_df.selectExpr("bigint(headers['page-id'])", *columns)
    assert to_multiset(actual_df) == to_multiset(
        build_expected_row(n, html) for n, _, html in pages
    )
    duplicates = records_df.filter("payload_bytes = 1000").collect()
    (original_id,) = {
        row.record_id for row in duplicates if row.record_type == "response"
    }
    assert {row.headers.get("warc-refers-to") for row in duplicates} == {
        None,
        original_id,
    }
    assert {row.headers.get("refers-to-page-id") for row in duplicates} == {None, "7"}
    magic_numbers = [path.read_bytes()[:4] for path in output_dir.glob("*.warc.zst")]
    assert magic_numbers.count(make_skippable_frame(0xD, b"")[:4]) > 1
    with pytest.raises(FileExistsError):
        write_archives(pages_df, str(output_dir), NOON)


def test_empty_input_writes_no_records(spark, tmp_path):
    write_archives(create_df(spark, [], PAGES_SCHEMA), str(tmp_path / "none"), NOON)
    assert read_archives(spark, str(tmp_path / "none")).isEmpty()


def test_report_matches_reference_sql(spark):
    data_dir = sample_dir("sf0.01")
    assert_same_rows(
        archived_pages(spark, data_dir), run_reference_sql("archived_pages", data_dir)
    )
