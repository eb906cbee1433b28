"""Pages survive the way into archives and back."""

import hashlib
import io
import zipfile
from collections import Counter

import pyarrow as pa
import pytest

from tablewise.llm import stored_zip, web_archives
from tablewise.session import new_output_dir


def test_round_trip(spark):
    long = "<p>é same</p>" * 40
    rows = [(5, "http://a.example/é x\r\nWARC-Type: y", long), (3, None, long), (9, "http://b.example/", long),
            (1, "http://c.example/", None), (2, "u", ""), (4, "u", "short"), (6, "u", "short"), (None, "u", long),
            (3, "again", long), (7, "u", "\r\n\r\n" * 100), (8, "u", "x" * 9_000_000), (None, "u", "no id " * 50)]
    pages = spark.createDataFrame([(*row, "clash") for row in rows], "page_id long, url string, html string, digest string")
    found = web_archives.read_archives(web_archives.write_archives(pages, new_output_dir(spark, "test"))).collect()
    expected = []
    for page_id, _, html in rows:
        raw = (html or "").encode()
        revisit = html == long and page_id != 3
        expected.append((page_id, len(raw), hashlib.sha256(raw).hexdigest(), "revisit" if revisit else "response",
                         3 if revisit else None, None if revisit else raw))
    assert Counter((r.page_id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to,
                    None if r.payload is None else bytes(r.payload)) for r in found) == Counter(expected)


def test_empty_table(spark):
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    assert web_archives.read_archives(web_archives.write_archives(pages, new_output_dir(spark, "test"))).count() == 0


@pytest.mark.parametrize("limit", [zipfile.ZIP64_LIMIT, 50])
def test_members_of_plain_and_zip64_packages(monkeypatch, limit):
    monkeypatch.setattr(zipfile, "ZIP64_LIMIT", limit)
    raw = io.BytesIO()
    with zipfile.ZipFile(raw, "w") as package:
        for name in ("a", "dir/é"):
            package.writestr(name, name.encode() * 99)
        package.writestr("packed", b"x" * 99, zipfile.ZIP_DEFLATED)
        package.comment = b"a comment"
    file = pa.BufferReader(raw.getvalue())
    found = stored_zip.members(file)
    for name in ("a", "dir/é"):
        start = stored_zip.data_start(file, found[name])
        assert stored_zip.read_range(file, start, found[name].size) == name.encode() * 99
    with pytest.raises(ValueError, match="compressed"):
        stored_zip.data_start(file, found["packed"])
    with pytest.raises(ValueError, match="not a ZIP"):
        stored_zip.members(pa.BufferReader(b"x" * 100))
