"""Removal of repeated passages equals a window-by-window search."""

import pytest
from plain import WORD, prose

from farelens.llm.passages import remove_repeated_passages


def expected(rows, window):
    first, out = {}, {}
    for doc_id, text in sorted(rows, key=lambda r: r[0]):
        words = WORD.findall(text or "")
        covered = [False] * len(words)
        for s in range(len(words) - window + 1):
            if first.setdefault(tuple(words[s : s + window]), doc_id) < doc_id:
                covered[s : s + window] = [True] * window
        out[doc_id] = (len(words), sum(covered), " ".join(w for w, c in zip(words, covered) if not c))
    return out


@pytest.mark.parametrize(("limit", "anchor_windows"), [(10_000, 50_000), (0, 0), (0, 100)])
def test_equals_window_search(spark, limit, anchor_windows):
    shared, other = prose(1, 80), prose(2, 50)
    rows = [(i, " ".join(prose(10 + i, 30) + shared[i % 3 :] + prose(40 + i, 30))) for i in range(12)]
    rows += [(20, " ".join(shared)), (21, " ".join(shared)), (22, " ".join(other)), (23, " ".join(["x", *other[:49]])), (24, "\n".join(other))]
    rows += [(30, None), (31, ""), (32, "same " * 3000), (33, "same " * 60), (34, "same " * 49), (20, " ".join(shared))]
    # A short line that comes back every few words, so that one anchor covers a long stretch of differing text.
    rows += [(40 + i, " ".join(w for k in range(12) for w in prose(3, 12) + prose(60 + (k * i) % 5, 9))) for i in range(4)]
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, ranges string")
    found = remove_repeated_passages(docs, limit=limit, anchor_windows=anchor_windows).collect()
    assert len(found) == len(rows)
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept) for r in found} == expected(rows, 50)


def test_empty_table_and_missing_id(spark):
    schema = "doc_id long, text string"
    assert remove_repeated_passages(spark.createDataFrame([], schema)).count() == 0
    text = " ".join(prose(1, 60))
    found = remove_repeated_passages(spark.createDataFrame([(None, text), (1, text)], schema)).collect()
    assert [r.n_removed for r in found] == [0, 0]
