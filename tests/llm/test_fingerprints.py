"""Fingerprints: equality, edited texts and their neighbours."""

import hashlib

from plain import prose

from farelens.llm.fingerprints import fingerprint_edits, in_id_ranges, with_next


def test_edits_follow_the_next_document(spark):
    rows = [(7 * i * i - 30, " ".join(prose(i, 3 * i)).replace("a ", "a. ").replace("e ", "e\n")) for i in range(40)]
    rows += [(5000, None), (5001, ""), (90000, "é😀" * 40000), (90001, "same text. And more of it."), (90002, "same text. And more of it.")]
    docs = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, tree int")
    found = {r.doc_id: r for r in fingerprint_edits(docs).collect()}
    assert len(found) == len(rows)
    ordered = sorted(rows)
    for k, (i, text) in enumerate(ordered):
        text, after = text or "", ordered[(k + 1) % len(ordered)][1] or ""
        cut = len(text) // 4
        edited = text[: len(text) - cut] + after[:cut]
        assert (found[i].n_chars, found[i].edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert (found[i].fingerprint == found[i].edited_fingerprint) == (text == edited)
    assert found[90001].fingerprint == found[90002].fingerprint and found[90001].near_next == 1
    assert found[5000].fingerprint == found[5001].fingerprint


def test_edit_is_located(spark):
    text = "\n".join(" ".join(prose(i, 12)) for i in range(8))
    row = fingerprint_edits(spark.createDataFrame([(1, text), (2, "x" * 200)], "doc_id long, text string")).where("doc_id = 1").first()
    assert [p.paragraph for p in row.edited_paragraphs] == [5, 6, 7] or [p.paragraph for p in row.edited_paragraphs] == [6, 7]
    assert row.near_edited > 0.5 > row.near_next


def test_one_row_repeated_rows_and_none(spark):
    schema = "doc_id long, text string"
    assert fingerprint_edits(spark.createDataFrame([], schema)).count() == 0
    assert fingerprint_edits(spark.createDataFrame([(1, "abcdefgh")], schema)).first().n_chars == 8
    assert fingerprint_edits(spark.createDataFrame([(1, "a b"), (1, "a b"), (None, "c")], schema)).count() == 3


def test_short_texts_are_like_their_edited_text(spark):
    texts = ["This.", "word", "A short line of text.", "語" * 30, "One sentence that is long enough to be a single leaf of the tree.", "Zq xv.\nJk."]
    rows = fingerprint_edits(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert all(r.near_edited > r.near_next for r in rows), [(r.doc_id, r.near_edited, r.near_next) for r in rows]


def test_id_ranges_are_even_for_uneven_ids(spark):
    ids = [*range(1000), *range(1 << 40, (1 << 40) + 1000), (1 << 62) + 1]
    docs = spark.createDataFrame([(i, str(i)) for i in [*ids, None]], "doc_id long, text string")
    sizes = [r["count"] for r in in_id_ranges(docs).where("doc_id is not null").groupBy("bucket").count().collect()]
    assert sum(sizes) == len(ids) and max(sizes) < 50
    after = {r.doc_id: r.next_text for r in with_next(docs, ["text"]).collect()}
    assert after == {i: str(j) for i, j in zip(ids, ids[1:] + ids[:1])} | {None: None}
