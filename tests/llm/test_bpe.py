"""Token ids and decoded texts equal those of the tokenizers library."""

import numpy as np
from plain import prose
from tokenizers import Tokenizer

from farelens.llm.bpe import decode_ids, encode_texts, tokenizer_path

TEXTS = [
    None, "", "  ", "Hello world, it's we'll DON'T 12345", "Ünïcode İSTANBUL ΑΣ ΣΑΣ", "<|endoftext|>x <|startoftext|>Hello",
    "\x00\x1c\x85 abc\x1fdef", "a" * 3000, "漢字かな😀😀👍🏽 é ﬁ", "###$$$!!!&&&" * 9, "'S 'T ' s", "ǅ ẞ ß ſt",
    " ".join(prose(1, 5000)), "the " * 20000,
]


def test_equals_library(spark):
    path = tokenizer_path()
    library = Tokenizer.from_file(path)
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, ids string")
    rows = decode_ids(encode_texts(docs, path), path).orderBy("doc_id").collect()
    assert rows == encode_texts(docs, path, decode=True).orderBy("doc_id").collect()
    for text, row in zip(TEXTS, rows, strict=True):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(row.ids, dtype="<u4").tolist() == ids
        assert row.decoded == library.decode(ids, skip_special_tokens=False)
