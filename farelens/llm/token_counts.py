"""Token counts of texts, without keeping the tokens.

For byte-level byte-pair vocabularies in the tokenizers library's format. Texts are cut where no token can
lie across the cut, every different piece is encoded once, in batches of like size in bytes, and only lengths
leave a task.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer, pre_tokenizers

VOCABULARY = "byte_bpe_50k.json"
TOKEN_LIMIT = 512
BATCH_BYTES = 1 << 20
# Longer pieces are cut again, at places inside words of scripts without blanks.
PIECE_CHARS = 1 << 16
# Pieces whose counts a worker remembers; it keeps them from batch to batch.
REMEMBERED = 300_000

# No token reaches from a visible character into the white space after it. Characters that some libraries
# take for white space and others don't (UNSURE) never stand next to a cut.
SPACE = r"\t-\r \xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
UNSURE = r"\x1c-\x1f\x85\u180e"
PIECE = re.compile(rf"(?:[{SPACE}{UNSURE}]*[^{SPACE}{UNSURE}]++)+?(?=[{SPACE}]|\Z)|(?s:.+)")
# Nor does one reach from a letter or digit into what isn't one.
AFTER_WORD = regex.compile(r"\p{L}[\p{N}\p{P}]|\p{N}[\p{L}\p{P}]")


@lru_cache(maxsize=2)
def load_tokenizer(path: str) -> Tokenizer:
    """The tokenizer in a file, without truncation and padding."""
    tokenizer = Tokenizer.from_file(path)
    if tokenizer.normalizer or not isinstance(tokenizer.pre_tokenizer, pre_tokenizers.ByteLevel):
        raise ValueError(f"{path} is no plain byte-level vocabulary")
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def safe_pieces(text: str | None, special: regex.Pattern | None = None, size: int = PIECE_CHARS) -> list[str]:
    """Pieces of a text whose token counts add up to the text's own.

    They end before white space. Where more than ``size`` characters hold none, a piece ends after a word
    too, and special tokens are pieces of their own.
    """
    pieces = PIECE.findall(text or "")
    if len(text or "") <= size or max(map(len, pieces)) <= size:
        return pieces
    return [short for piece in pieces for short in (_after_words(piece, special, size) if len(piece) > size else [piece])]


def _after_words(text: str, special: regex.Pattern | None, size: int) -> Iterator[str]:
    for part in special.split(text) if special else [text]:
        at = 0
        while len(part) - at > size and (end := AFTER_WORD.search(part, at + size - 1)):
            yield part[at : end.start() + 1]
            at = end.start() + 1
        yield part[at:]


def byte_batches(sizes: np.ndarray, limit: int = BATCH_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of neighbours with about equal sums, each near ``limit`` at most; a larger item stands alone."""
    total = np.cumsum(sizes)
    if not len(total):
        return
    parts = -(-int(total[-1]) // limit) or 1
    edges = np.searchsorted(total, np.arange(1, parts) * (total[-1] / parts), side="left") + 1
    edges = np.unique(np.concatenate(([0], edges, [len(sizes)])))
    yield from zip(edges[:-1].tolist(), edges[1:].tolist())


def count_tokens(text: Column, path: str) -> Column:
    """Number of tokens of a text by the tokenizer file at ``path``, present on every executor.

    The whole text counts, with special tokens that it spells out, and none are added. A null or empty text
    has none.
    """

    @F.arrow_udf("long")
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        # Spark runs one task per core, so the library shall not start threads of its own.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokenizer = load_tokenizer(path)
        words = [t.content for t in tokenizer.get_added_tokens_decoder().values()]
        special = regex.compile("(" + "|".join(map(regex.escape, words)) + ")") if words else None
        known: dict[str, int] = {}
        for texts in batches:
            counts = []
            for a, b in byte_batches(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)):
                if len(known) > REMEMBERED:
                    known.clear()
                pieces = [safe_pieces(t, special) for t in texts[a:b].to_pylist()]
                new = list({p for found in pieces for p in found if p not in known})
                for c, d in byte_batches(np.array([len(p) for p in new])):
                    known.update(zip(new[c:d], map(len, tokenizer.encode_batch_fast(new[c:d], add_special_tokens=False))))
                counts += [sum(map(known.__getitem__, found)) for found in pieces]
            yield pa.array(counts, pa.int64())

    return count(text)


def vocabulary_path(folder: str | None = None) -> str:
    """The vocabulary file in ``folder``, by default the folder named by TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY)


def count_document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it is longer than a model's window."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    text = F.coalesce("text", F.lit(""))
    counted = docs.select(
        "doc_id", F.octet_length(text).cast("long").alias("n_bytes"), count_tokens(F.col("text"), vocabulary_path()).alias("n_tokens")
    )
    return counted.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)
