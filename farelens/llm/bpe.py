"""Byte-pair encoding with a compiled token automaton, and decoding by its arc labels.

The automaton's states are tokens, and it has an arc from one token to the next if the merge
rules leave the two side by side. It starts with one state for every symbol and grows by one
gadget per merge rule, in order of rank: rule (u, v) adds the token uv, which lives on the left
edge as v did and on the right edge as u did, until a later rule consumes it. Reading a word
along the arcs gives the one path that the merge rules would reach by rewriting.
"""

from __future__ import annotations

import json
import os
import struct
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelens.llm.wordhash import in_chunks

VOCABULARY = "word_bpe_49k.json"
WORD = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\p{White_Space}\p{L}\p{N}]+", regex.V1
)
# str.split() takes these for white space; the vocabulary's rules don't.
SEPARATORS = regex.compile("[\x1c-\x1f]")
# Entries of each table that a worker remembers; it keeps them from task to task.
REMEMBERED = 200_000


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in the vocabulary."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    spare = iter(range(256, 512))
    return [chr(b) if b in shown else chr(next(spare)) for b in range(256)]


class TokenAutomaton:
    """Encoder for pre-split words, compiled from a vocabulary and its ranked merge rules."""

    def __init__(self, vocabulary: dict[str, int], merges: list[tuple[str, str]], suffix: str):
        self.ids, self.suffix = vocabulary, suffix
        self.rank: dict[tuple[int, int], int] = {}
        # (piece, rank that consumes it), from the whole token inwards, at its right and left edge.
        never = len(merges)
        self.right_edge = {i: [(i, never)] for i in vocabulary.values()}
        self.left_edge = {i: [(i, never)] for i in vocabulary.values()}
        for rank, (u, v) in enumerate(merges):
            a, b, ab = vocabulary[u], vocabulary[v], vocabulary[u + v]
            self.rank[a, b] = rank
            self.right_edge[ab] = [(ab, never), (b, rank), *self.right_edge[b][1:]]
            self.left_edge[ab] = [(ab, never), (a, rank), *self.left_edge[a][1:]]
        self.longest = max(map(len, vocabulary))
        self.arcs: dict[tuple[int, int], bool] = {}

    def has_arc(self, a: int, b: int) -> bool:
        """Whether tokens a and b can stand side by side: no rule joins their edges while both pieces live."""
        found = self.arcs.get((a, b))
        if found is None:
            rank = self.rank
            found = not any(
                (r := rank.get((x, y))) is not None and r < x_until and r <= y_until
                for x, x_until in self.right_edge[a]
                for y, y_until in self.left_edge[b]
            )
            if len(self.arcs) >= 2 * REMEMBERED:
                self.arcs.clear()
            self.arcs[a, b] = found
        return found

    def path(self, symbols: str) -> list[int]:
        """Tokens along the only path that spells a non-empty word, given in byte symbols.

        The longest next token is tried first. Whatever way leads to a position, its last token is
        the same, so a position without a way on is never entered twice.
        """
        n, ids, arcs, longest = len(symbols), self.ids, self.arcs, self.longest
        tokens: list[int] = []
        at = [0]
        dead: set[int] = set()
        end = min(n, longest)
        while at[-1] < n:
            start = at[-1]
            while end > start:
                token = ids.get(symbols[start:end] if end < n else symbols[start:] + self.suffix)
                if token is not None and end not in dead:
                    if not start:
                        break
                    known = arcs.get((tokens[-1], token))
                    if known or known is None and self.has_arc(tokens[-1], token):
                        break
                end -= 1
            if end > start:
                tokens.append(token)
                at.append(end)
                end = min(n, end + longest)
            else:
                dead.add(at.pop())
                tokens.pop()
                end = start - 1
        return tokens


class Tokenizer:
    """A tokenizer file: normalisation, word split, automaton, and special tokens found in raw text."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        model = spec["model"]
        merges = [tuple(m) if isinstance(m, list) else tuple(m.split(" ")) for m in model["merges"]]
        self.automaton = TokenAutomaton(model["vocab"], merges, model["end_of_word_suffix"])
        self.special = {t["content"]: struct.pack("<I", t["id"]) for t in spec["added_tokens"]}
        self.split = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self.labels = {i: s for s, i in model["vocab"].items()} | {t["id"]: t["content"] for t in spec["added_tokens"]}
        self.table = byte_symbols()
        self.known: dict[str, bytes] = {}
        self.words: dict[str, bytes] = {}

    def encode(self, text: str | None) -> bytes:
        """Token ids as little-endian unsigned 32-bit integers."""
        out: list[bytes] = []
        known, encode = self.known, self._encode_run
        for piece in self.split.split(text or "") if self.split else [text or ""]:
            if piece in self.special:
                out.append(self.special[piece])
            elif SEPARATORS.search(piece):
                out.append(encode(piece))
            else:
                out += [known[run] if run in known else encode(run) for run in piece.split()]
        return b"".join(out)

    def _encode_run(self, run: str) -> bytes:
        """Ids of a run of characters; runs between white space are remembered up to a bound."""
        # Each capital sigma is lowered alone, whatever letters follow it.
        plain = unicodedata.normalize("NFC", run).replace("Σ", "σ").lower()
        found = b"".join([self.words.get(word) or self._encode_word(word) for word in WORD.findall(plain)])
        if len(run) <= 64:
            if len(self.known) >= REMEMBERED:
                self.known.clear()
            self.known[run] = found
        return found

    def _encode_word(self, word: str) -> bytes:
        shown = word.isascii() and word.isprintable()
        path = self.automaton.path(word if shown else "".join([self.table[b] for b in word.encode("utf-8", "replace")]))
        found = struct.pack(f"<{len(path)}I", *path)
        if len(word) <= 64:
            if len(self.words) >= REMEMBERED:
                self.words.clear()
            self.words[word] = found
        return found

    def decode(self, ids: bytes) -> str:
        """The labels of the tokens, joined by blanks."""
        return " ".join(map(self.labels.__getitem__, np.frombuffer(ids, dtype="<u4").tolist()))


@lru_cache(maxsize=2)
def load_tokenizer(path: str) -> Tokenizer:
    return Tokenizer(path)


def encode_texts(docs: DataFrame, path: str, decode: bool = False) -> DataFrame:
    """Encode the ``text`` of every row with the tokenizer file at ``path``, present on every executor.

    Returns ``doc_id`` and ``ids`` (binary: little-endian unsigned 32-bit integers), one row per
    input row. A null or empty text has no ids. With ``decode``, ``decoded`` holds the text that the
    ids decode to; doing both in one pass needs one Python worker per task instead of two.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokenizer = load_tokenizer(path)
        for frame in batches:
            texts = frame["text"].tolist()
            for a, b in in_chunks(texts, 1 << 21):
                out = pd.DataFrame({"doc_id": frame["doc_id"].iloc[a:b], "ids": [tokenizer.encode(t) for t in texts[a:b]]})
                yield out.assign(decoded=[tokenizer.decode(i) for i in out["ids"]]) if decode else out

    return docs.select("doc_id", "text").mapInPandas(run, "doc_id long, ids binary" + ", decoded string" * decode)


def decode_ids(encoded: DataFrame, path: str) -> DataFrame:
    """Add ``decoded`` to rows of ``doc_id`` and ``ids``; null ids give an empty text."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokenizer = load_tokenizer(path)
        for frame in batches:
            for a in range(0, len(frame), 500):
                part = frame.iloc[a : a + 500]
                yield part.assign(decoded=[tokenizer.decode(i or b"") for i in part["ids"]])

    return encoded.select("doc_id", "ids").mapInPandas(run, "doc_id long, ids binary, decoded string")


def tokenizer_path(folder: str | None = None) -> str:
    """The vocabulary file in ``folder``, by default the folder named by TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY)


def encode_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token count and digests of the ids and of the decoded text of every document."""
    path = tokenizer_path()
    coded = encode_texts(spark.read.parquet(f"{folder}/documents.parquet"), path, decode=True)
    return coded.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )
