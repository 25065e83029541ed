"""Rearranged texts equal a line-by-line version, and the original is restored from them."""

import hashlib

import pytest

from farelens.llm.infilling import Layout, move_middles, restore_text

TEXTS = [
    None, "", "\n", "\n\n\n", "one line", "a\nb\nc", "é😀\nzweite\n\ndritte\n", "has <M> mark\nx", "< P>\n<S\n>", "line of text\n" * 20000,
    "x" * 100000, "a\r\nb\x85c d\n", "a\nb\nc",
]


def expected(doc_id, text, layout):
    text = text or ""
    digest = hashlib.sha256(f"{layout.seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[8 * k : 8 * k + 8], 16) for k in range(4)]
    lines = text.split("\n")
    units = [line + "\n" for line in lines[:-1]] + lines[-1:] * bool(lines[-1])
    n = len(units)
    a, b = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    p, m, s = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if not text or any(k in text for k in ("<P>", "<S>", "<M>")) or h[2] % 100 >= layout.changed:
        return n, "plain", None, None, text
    if h[3] % 100 < layout.suffix_first:
        return n, "spm", len(p), len(m), f"<S>{s}<P>{p}<M>{m}"
    return n, "psm", len(p), len(m), f"<P>{p}<S>{s}<M>{m}"


@pytest.mark.parametrize("layout", [Layout(), Layout(changed=60, suffix_first=20, seed=3)])
def test_equals_line_by_line_version(spark, layout):
    rows = [(None if i == 40 else i, TEXTS[i % len(TEXTS)], "x") for i in range(3 * len(TEXTS) + 3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, output string")
    moved = move_middles(docs, layout)
    found = moved.select("*", restore_text(moved.output, moved.form, layout).alias("restored")).collect()
    assert [r.restored for r in found] == [t or "" for _, t, _ in rows]
    assert [(r.n, r.form, r.prefix_chars, r.middle_chars, r.output) for r in found] == [expected(i, t, layout) for i, t, _ in rows]
    assert move_middles(docs.where("false"), layout).count() == 0
