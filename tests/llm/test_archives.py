"""WARC packages: round trips, revisits, and ZIP directories of every form."""

from __future__ import annotations

import hashlib
import io
import zipfile

import pyarrow as pa
import pytest

from feira.llm import archives

HTML = ["<p>" + "x" * 200, None, "", "short", "short", "<p>" + "x" * 200, "é\r\n\r\nWARC/1.1" * 20, "<p>" + "x" * 200]


def test_records_round_trip(spark):
    rows = [(i, f"http://a.example/ü?{i}\n" if i % 2 else None, h) for i, h in enumerate(HTML)] + [(None, "u", "lost" * 50)]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string").repartition(3)
    found = archives.read_archives(archives.write_archives(archives.with_revisits(pages)), with_payload=True).collect()
    assert len(found) == len(rows)
    for r in found:
        payload = (HTML[r.page_id] if r.page_id is not None else "lost" * 50) or ""
        revisit = r.page_id in (5, 7)
        assert (r.record_type, r.refers_to) == (("revisit", 0) if revisit else ("response", None))
        assert (r.payload_bytes, r.payload_digest) == (len(payload.encode()), hashlib.sha256(payload.encode()).hexdigest())
        assert bytes(r.payload) == (b"" if revisit else payload.encode())


def test_no_pages_no_archives(spark):
    pages = spark.createDataFrame([], "page_id bigint, url string, html string")
    assert archives.read_archives(archives.write_archives(archives.with_revisits(pages))).count() == 0


@pytest.mark.parametrize("wide", [False, True])
def test_members_of_a_zip(wide, monkeypatch):
    if wide:  # the standard library then writes ZIP64 fields for these small files too
        monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 10)
        monkeypatch.setattr(zipfile, "ZIP_FILECOUNT_LIMIT", 1)
    data = io.BytesIO()
    with zipfile.ZipFile(data, "w") as z:
        z.writestr("a", b"first" * 9)
        z.writestr("dir/b", b"second")
        z.comment = b"PK\5\6 in a comment"
    file = pa.BufferReader(data.getvalue())
    found = archives.members(file)
    assert {n: data.getvalue()[m.start : m.start + m.size] for n, m in found.items()} == {"a": b"first" * 9, "dir/b": b"second"}


def test_other_files_are_refused():
    with pytest.raises(ValueError):
        archives.members(pa.BufferReader(b"x" * 100))
    data = io.BytesIO()
    with zipfile.ZipFile(data, "w", zipfile.ZIP_DEFLATED) as z:
        z.writestr("a", b"first" * 9)
    with pytest.raises(ValueError):
        archives.members(pa.BufferReader(data.getvalue()))
