"""Token counts equal those of the tokenizers library."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from plain import prose
from pyspark.sql import functions as F

from farelens.llm.token_counts import byte_batches, count_tokens, load_tokenizer, safe_pieces, vocabulary_path

END = "<|endoftext|>"
TEXTS = [
    None, "", " ", "Hello  world\n\n it's we'll\t12345 ", f"a {END}b{END} {END}", "!\x1c! \x85 a᠎ b\x1f", "漢字。かな、" * 20000,
    "a" * 70000, f"x1y2{END}" * 9000, "the " * 50000, " ".join(prose(1, 5000)), "\n" * 3000 + "end", "é ﬁ 😀👍🏽 　　x",
]


def plain_count(text):
    return len(load_tokenizer(vocabulary_path()).encode(text or "", add_special_tokens=False).ids)


def test_equals_library(spark):
    docs = spark.createDataFrame([(t,) for t in [*TEXTS, *TEXTS[:4]]], "text string")
    rows = docs.select("text", count_tokens(F.col("text"), vocabulary_path()).alias("n")).collect()
    assert len(rows) == len(TEXTS) + 4
    assert [r.n for r in rows] == [plain_count(r.text) for r in rows]
    assert docs.where("false").select(count_tokens(F.col("text"), vocabulary_path())).count() == 0


@settings(max_examples=300, deadline=None)
@given(st.text(alphabet="a1é漢。!'s \n\t\x1c\x85\xa0　<|", max_size=40))
def test_pieces_add_up(text):
    for size in (3, 1000):
        pieces = safe_pieces(text, size=size)
        assert "".join(pieces) == text
        assert sum(map(plain_count, pieces)) == plain_count(text)


@pytest.mark.parametrize("sizes", [[], [0], [5], [0, 0, 9, 1, 1, 30, 1], [1] * 100])
def test_batches_cover_everything_once(sizes):
    found = list(byte_batches(np.array(sizes, dtype=np.int64), 10))
    assert [i for a, b in found for i in range(a, b)] == list(range(len(sizes)))
    assert all(sum(sizes[a:b]) <= 20 or max(sizes[a:b]) > 10 for a, b in found)
