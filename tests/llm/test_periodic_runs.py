"""Runs equal a search over all periods and places."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from plain import WORD, prose

from farelens.llm import periodic_runs
from farelens.llm.periodic_runs import collapse_repetition


def expected(text, least=12):
    words = WORD.findall(text or "")
    n, found = len(words), {}
    for p in range(1, n // 2 + 1):
        i = 0
        while i < n - p:
            j = i
            while j < n - p and words[j] == words[j + p]:
                j += 1
            if j + p - i >= max(least, 2 * p):
                found.setdefault((i, j + p), p)
            i = max(j, i + 1)
    runs = sorted((s, p, e - s) for (s, e), p in found.items())
    gone = {i for s, p, length in runs for i in range(s + p, s + length)}
    return len(words), [(s, length, p) for s, p, length in runs], " ".join(w for i, w in enumerate(words) if i not in gone)


def thue_morse(n):
    return [str(bin(i).count("1") & 1) for i in range(n)]


def fibonacci(n):
    a, b = ["0"], ["0", "1"]
    while len(b) < n:
        a, b = b, b + a
    return b[:n]


SEQUENCES = [
    [], ["a"], ["a"] * 11, ["a"] * 12, ["a"] * 600, prose(1, 900), prose(1, 100) * 2, [*prose(2, 50), *prose(1, 100) * 3, "x"],
    ["a", "b"] * 40 + ["a", "b", "c"] * 40, thue_morse(700), fibonacci(700), (["a"] * 20 + ["b"]) * 20, prose(3, 5) * 9 + prose(4, 6) * 9,
]


def collapse(spark, texts, least=12):
    docs = spark.createDataFrame([(i, t, "x") for i, t in texts], "doc_id long, text string, runs string")
    found = collapse_repetition(docs, least).collect()
    return sorted((r.doc_id or 0, r.n_words, [tuple(x) for x in r.runs], r.kept) for r in found)


def test_equals_plain_search(spark):
    texts = list(enumerate([" ".join(s) for s in SEQUENCES] + [None, "", " \n ", "é\t" * 30, " a  b \r\n c "], 1))
    texts += [texts[4], (None, "z " * 40), (None, "y " * 50), (5, "w " * 44)]
    assert collapse(spark, texts) == sorted((i or 0, *expected(t)) for i, t in texts)
    assert collapse(spark, []) == []


@pytest.mark.parametrize("tile", [16, 64])
def test_tiles_do_not_change_runs(spark, monkeypatch, tile):
    monkeypatch.setattr(periodic_runs, "TILE_WORDS", tile)
    texts = list(enumerate(" ".join(s) for s in SEQUENCES))

    def one_tile_at_a_time(words, octave):
        least_period, n, out = 1 << octave, len(words), []
        for own in range(0, n, max(tile, 8 * least_period)):
            reach = max(2 * least_period, 12)
            at, end = max(own - reach, 0), min(n, own + max(tile, 8 * least_period) + 2 * least_period + reach)
            found = periodic_runs.solve_tiles(words[at:end], np.array([0, end - at]), np.array([own - at]), np.array([octave]))
            out += [(s + at, e + at, p) for _, s, e, p in zip(*map(np.ndarray.tolist, found))]
        return out

    for _, text in texts:
        codes = np.unique(text.split(), return_inverse=True)[1].astype(np.int32)
        pieces = sorted((p, s, e) for k in range(max(len(codes).bit_length() - 1, 0)) for s, e, p in one_tile_at_a_time(codes, k))
        runs = []
        for p, s, e in pieces:
            if runs and runs[-1][0] == p and s <= runs[-1][2] - p:
                runs[-1][2] = max(runs[-1][2], e)
            else:
                runs.append([p, s, e])
        assert sorted((s, e - s, p) for p, s, e in runs) == sorted(expected(text)[1])


@settings(max_examples=300, deadline=None)
@given(st.lists(st.integers(0, 2), min_size=1, max_size=60), st.integers(1, 4), st.sampled_from([2, 5, 12]))
def test_one_tile_equals_plain_search(words, times, least):
    codes = np.array(words * times, dtype=np.int32)
    found = []
    for k in range(max(len(codes).bit_length() - 1, 0)):
        _, start, end, period = periodic_runs.solve_tiles(codes, np.array([0, len(codes)]), np.array([0]), np.array([k]), least)
        found += zip(start.tolist(), (end - start).tolist(), period.tolist())
    assert sorted(found) == sorted(expected(" ".join(map(str, codes.tolist())), least)[1])
