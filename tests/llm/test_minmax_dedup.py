"""Near-duplicate groups equal those of comparing all pairs."""

from itertools import combinations

import pytest
from plain import prose, shingles

from farelens.llm.minmax_dedup import near_duplicates


def table():
    base = prose(1, 120)
    rows = [(9, " ".join(base)), (4, " ".join(base)), (5, " ".join(base).upper()), (1, None), (2, ""), (3, " \t\n")]
    rows += [(20 + i, " ".join(base[:i] + ["new"] + base[i + 1 :])) for i in range(0, 120, 7)]
    # A chain: every text is near the next one, the ends are far apart.
    rows += [(1000 + i, " ".join(prose(2, 200)[8 * i : 8 * i + 100])) for i in range(12)]
    rows += [(200, "two words"), (201, "Two  words"), (202, "two"), (300, "same " * 5000), (301, "same " * 9), (4, " ".join(base))]
    return rows


def expected(rows):
    sets = {i: shingles(t) for i, t in rows}
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a, b in combinations(sorted(sets), 2):
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
            low, high = sorted((find(a), find(b)))
            root[high] = low
    return {i: (len(s), find(i), find(i) == i) for i, s in sets.items()}


@pytest.mark.parametrize("block", [1000, 4])
def test_groups_equal_all_pairs(spark, block):
    rows = table()
    docs = spark.createDataFrame([(i, t, 0) for i, t in rows], "doc_id long, text string, node int")
    found = near_duplicates(docs, block=block).collect()
    assert len(found) == len(rows)
    want = expected(rows)
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in found} == want


def test_empty_table_and_missing_id(spark):
    schema = "doc_id long, text string"
    assert near_duplicates(spark.createDataFrame([], schema)).count() == 0
    row = near_duplicates(spark.createDataFrame([(None, "a b c d e f")], schema)).first()
    assert (row.component_id, row.kept) == (None, True)
