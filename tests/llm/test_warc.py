"""Test WARC round trips with synthetic pages and simulated file corruption."""

import gzip
from hashlib import sha256
from random import Random

import pyarrow as pa
import pytest

from opsflow.llm.warc import build_payload_index, read_warc, write_warc
from opsflow.llm.warc_members import Archive
from tests.comparing import collect_rows
from tests.llm.corpus import generate_text, with_clashing_columns

PAGES_SCHEMA = "page_id bigint, url string, html string"


def member(block: bytes) -> bytes:
    """Build a WARC record as an uncompressed gzip member, so its payload appears verbatim."""
    record = b"WARC/1.0\r\nContent-Length: %d\r\n\r\n%s\r\n\r\n" % (len(block), block)
    return gzip.compress(record, compresslevel=0)


def read_blocks_by_range(content: bytes, split_bytes: int) -> list[bytes | None]:
    archive = Archive(pa.BufferReader(content))
    return [
        record and record.block
        for start in range(0, len(content), split_bytes)
        for _, record in archive.records_of_range(start, start + split_bytes)
    ]


@pytest.mark.parametrize("split_bytes", [1, 2, 3, 77, 500, 10**6])
def test_each_record_is_read_by_one_split_even_with_nested_archives(split_bytes):
    blocks = [
        b"",
        b"\x1f\x8b\x08" * 9,
        member(b"inner") * 3,
        gzip.compress(b"WARC/1.0"),
        b"last",
    ]
    assert read_blocks_by_range(b"".join(map(member, blocks)), split_bytes) == blocks


@pytest.mark.parametrize("split_bytes", [9_000, 50_000, 10**6])
def test_corruption_affects_same_records_regardless_of_split_size(split_bytes):
    blocks = [Random(n).randbytes(30_000) for n in range(9)]
    blocks[1] = member(b"inner" * 2000) * 20
    members = [member(block) for block in blocks]
    members[3] = members[3][:100] + b"garbled" + members[3][107:]
    content = b"".join(members)[:-10]
    assert read_blocks_by_range(content, split_bytes) == [
        *blocks[:3],
        None,
        *blocks[4:8],
        None,
    ]


def test_pages_round_trip_with_duplicates_as_revisit_records(spark, table, tmp_path):
    large_html = "é" * 50
    small_html = "x" * 99
    long_text = generate_text(Random(1), 200_000)
    html_by_id = {
        5: large_html,
        3: large_html,
        9: large_html,
        1: small_html,
        2: small_html,
        6: None,
        7: "",
        8: long_text,
    }
    html_by_id[4] = "\r\n\r\nWARC/1.1\r\n\r\n"
    urls = {1: None, 2: "http://a/é b\r\nPage-ID: 0"}
    rows = [(n, urls.get(n, f"http://a/{n}"), html) for n, html in html_by_id.items()]
    output_dir = f"{tmp_path}/new archive"
    write_summary = write_warc(
        with_clashing_columns(table(PAGES_SCHEMA, [*rows, rows[0], (None,)])),
        output_dir,
    )
    assert sum(count for _, count in collect_rows(write_summary)) == len(html_by_id)

    records = read_warc(spark, output_dir, split_bytes=20_000)
    actual = {row[0]: row[1:6] for row in collect_rows(build_payload_index(records))}
    stored_urls = {1: "about:blank", 2: "http://a/%C3%A9%20b%0D%0APage-ID:%200"}
    for n, html in html_by_id.items():
        payload = (html or "").encode()
        type_and_ref = ("revisit", 3) if n in (5, 9) else ("response", None)
        url = stored_urls.get(n, f"http://a/{n}")
        assert actual.pop(n) == (
            len(payload),
            sha256(payload).hexdigest(),
            *type_and_ref,
            url,
        )
    assert not actual
    decompressed = b"".join(
        gzip.decompress(f.read_bytes()) for f in tmp_path.glob("*/*.warc.gz")
    )
    assert decompressed.count(large_html.encode()) == 1
    with pytest.raises(FileExistsError):
        write_warc(table(PAGES_SCHEMA, []), output_dir)


def test_corrupt_record_raises_unless_skip_damage_is_set(spark, tmp_path):
    (tmp_path / "cut.warc.gz").write_bytes(member(b"whole") + member(b"cut")[:-3])
    with pytest.raises(Exception, match="no valid record at byte"):
        read_warc(spark, str(tmp_path)).collect()
    records = read_warc(spark, str(tmp_path), skip_damage=True)
    assert collect_rows(records, "payload", "damaged") == [
        (b"whole", False),
        (None, True),
    ]


def test_empty_input_writes_empty_archive(spark, table, tmp_path):
    assert collect_rows(write_warc(table(PAGES_SCHEMA, []), f"{tmp_path}/warc")) == []
    assert collect_rows(build_payload_index(read_warc(spark, f"{tmp_path}/warc"))) == []
