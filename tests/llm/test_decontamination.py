"""Found test items equal those of comparing every document with every item."""

from plain import prose, shingles

from farelens.llm.decontamination import find_test_items


def test_equals_full_comparison(spark):
    items = [(i, " ".join(prose(i, 12 + 9 * i))) for i in range(8)] + [(50, "only three words"), (51, ""), (52, None)]
    docs = [(i, " ".join(prose(100 + i, 300) + prose(i, 12 + 9 * i)[: 6 + 8 * i] + prose(200 + i, 50))) for i in range(8)]
    docs += [(20, " ".join(prose(7, 75)).upper()), (21, None), (22, ""), (23, "Only three  words"), (24, "a " * 20000), (20, "else")]
    found = find_test_items(
        spark.createDataFrame([(i, t, 1) for i, t in docs], "doc_id long, text string, item_id int"),
        spark.createDataFrame(items, "item_id long, text string"),
    ).collect()
    want = {}
    for d, text in docs:
        for i, item in items:
            both = len(shingles(text) & shingles(item))
            if both and both >= 0.75 * len(shingles(item)):
                want[d, i] = both
    assert want and {(r.doc_id, r.item_id): r.n_found for r in found} == want
    assert len(found) == len(want)


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert find_test_items(docs, spark.createDataFrame([(1, "a b c d e f")], "item_id long, text string")).count() == 0
