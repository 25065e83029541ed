"""Searches in the word index equal plain searches."""

import numpy as np
import pytest

from farelens.llm.fm_index import SEPARATOR, FMIndex, repeated_parts


def test_ranges_count_occurrences():
    rng = np.random.default_rng(1)
    text = np.append(rng.integers(1, 4, 500), SEPARATOR)
    index = FMIndex(text, np.arange(501), 6)
    for _ in range(200):
        pattern = rng.integers(1, 4, rng.integers(1, 7))
        low, high = np.array([0]), np.array([501])
        for symbol in pattern[::-1]:
            low, high = index.extend(low, high, np.array([symbol]))
        places = [i for i in range(500) if list(text[i : i + len(pattern)]) == list(pattern)]
        assert high[0] - low[0] == len(places)
        if places:
            assert index.least_owner(low, high)[0] == places[0]


@pytest.mark.parametrize("symbols", [1, 2, 5, 300])
def test_repeated_parts_equal_plain_search(symbols):
    rng, width = np.random.default_rng(symbols), 5
    pieces = [rng.integers(1, symbols + 1, rng.integers(width, 2 * width)) for _ in range(60)]
    pieces += [np.concatenate((pieces[i][:2], pieces[i + 1])) for i in range(20)]
    owners = rng.integers(0, 30, len(pieces))
    text = np.concatenate([np.append(p, SEPARATOR) for p in pieces])
    lengths = np.array([len(p) for p in pieces])
    begin = np.cumsum(lengths + 1) - lengths - 1
    first, last = repeated_parts(text, np.repeat(owners, lengths + 1), begin, lengths - width + 1, width)
    held = {}
    for p, o in zip(pieces, owners):
        for s in range(len(p) - width + 1):
            held[tuple(p[s : s + width])] = min(o, held.get(tuple(p[s : s + width]), o))
    for i, (p, o) in enumerate(zip(pieces, owners)):
        hits = [s for s in range(len(p) - width + 1) if held[tuple(p[s : s + width])] < o]
        assert (first[i], last[i]) == ((hits[0], hits[-1]) if hits else (-1, -1))
