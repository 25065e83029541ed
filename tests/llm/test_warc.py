"""Archives read back as written, and damage is seen."""

import hashlib
import io
import zlib

import pytest

from farelens.llm.warc import archive_pages, read_members, read_record, write_record


def test_round_trip(spark):
    long = "<p>é" + "x" * 200
    rows = [(3, "http://a/\r\nb é", long), (1, None, long), (2, "u", "short"), (4, "u", "short"), (5, "u", None), (6, "u", ""), (None, "u", long), (7, "u", "y" * 500000), (1, None, long)]
    pages = spark.createDataFrame([(*r, 1) for r in rows], "page_id long, url string, html string, refers_to int")
    found = archive_pages(pages).collect()
    want = [(i, len((h or "").encode()), hashlib.sha256((h or "").encode()).hexdigest(), 1 if h == long and i != 1 else None) for i, _, h in rows]
    assert sorted(((r.page_id, r.payload_bytes, r.payload_digest, r.refers_to) for r in found), key=str) == sorted(want, key=str)
    assert all(r.intact and (r.record_type == "revisit") == (r.refers_to is not None) for r in found)
    assert len(found) == len(rows)


def test_no_pages(spark):
    assert archive_pages(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0


def test_members_and_damage():
    members = [write_record(i, "http://a", b"text %d" % i, None) for i in range(5)]
    assert [read_record(m)["page_id"] for m in read_members(io.BytesIO(b"".join(members)), size=7)] == [0, 1, 2, 3, 4]
    with pytest.raises(EOFError):
        list(read_members(io.BytesIO(b"".join(members)[:-30])))
    # A record whose text was changed after writing, made up for the test.
    changed = zlib.decompress(members[1], 31).replace(b"text 1", b"text 9")
    assert not read_record(changed)["intact"]
