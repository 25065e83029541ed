"""Secrets in texts: known formats, and strings whose sliding-window entropy is too high for prose.

Everything runs inside SQL expressions. Spans are code-point offsets, end exclusive.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ASSIGN = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
# A run is found from its first character on, so asking for the least length drops the same runs as a later check.
ACCESS = "AKIA[A-Z0-9]{12,}"
HEX = "[0-9a-f]{32,}"
KINDS = ("assign", "access", "hex", "entropy")
MASK = "[secret]"


@dataclass(frozen=True)
class CharacterClass:
    """Strings over one alphabet are suspect if a window reaches so many bits per character."""

    alphabet: str
    window: int
    bits: float


HEX_CLASS = CharacterClass("0123456789ABCDEF", 24, 3.0)
BASE64_CLASS = CharacterClass("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-", 24, 4.0)
# Harmless strings: identifiers with fixed dashes, slugs and paths of words, and marked examples. Repeated
# groups are possessive, since the others are matched by recursion, which a long string would exhaust.
ALLOWED = (
    "[0-9A-Fa-f]{8}(-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}",
    "[0-9]++([-/_][0-9]++)*+",
    "[-/_=]*+([A-Za-z]++|[0-9]{1,4}+)([-/_=]++([A-Za-z]++|[0-9]{1,4}+))*+[-/_=]*+",
    ".*(?i:example|placeholder|changeme).*",
)


SPAN = "struct<start:int,place:int,end:int,kind:string,found:string,first_byte:int,end_byte:int>"
# Stands for characters of known spans while the rest of a text is searched; as long in bytes as they are.
COVERED = "\x1a"
BLOCK = 512


def bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value worked out once however often it is used."""
    return F.transform(F.array(value), use)[0]


def running(items: Column, begin: Column, kind: str, step: Callable[[Column, Column], Column]) -> Column:
    """The states of a fold after every item.

    An array that grows item by item is copied each time, so states are gathered in blocks.
    """

    def add(state: Column, item: Column) -> Column:
        return bind(step(state["last"], item), lambda new: F.struct(new.alias("last"), F.concat(state["all"], F.array(new)).alias("all")))

    def add_block(state: Column, block: Column) -> Column:
        inner = F.aggregate(block, F.struct(state["last"].alias("last"), F.array().cast(f"array<{kind}>").alias("all")), add)
        return bind(inner, lambda new: F.struct(new["last"].alias("last"), F.concat(state["all"], F.array(new["all"])).alias("all")))

    blocks = F.transform(F.sequence(F.lit(1), F.size(items), F.lit(BLOCK)), lambda first: F.slice(items, first, F.lit(BLOCK)))
    start = F.struct(begin.cast(kind).alias("last"), F.array().cast(f"array<array<{kind}>>").alias("all"))
    return F.when(F.size(items) > 0, F.flatten(F.aggregate(blocks, start, add_block)["all"])).otherwise(F.array().cast(f"array<{kind}>"))


def find_spans(text: Column, pattern: str, kind: str) -> Column:
    """All leftmost matches as an array of (start, place, end, kind, found, first_byte, end_byte)."""

    def locate(parts: Column) -> Column:
        def follow(last: Column, i: Column) -> Column:
            gap, match = F.get(parts["between"], i), F.get(parts["found"], i)
            start, first_byte = last["end"] + F.length(gap), last["end_byte"] + F.octet_length(gap)
            return F.struct(
                start.alias("start"), F.lit(KINDS.index(kind)).alias("place"), (start + F.length(match)).alias("end"),
                F.lit(kind).alias("kind"), match.alias("found"), first_byte.alias("first_byte"),
                (first_byte + F.octet_length(match)).alias("end_byte"),
            )

        zero = F.lit(0)
        begin = F.struct(zero, zero, zero, F.lit(""), F.lit(""), zero, zero)
        return running(F.transform(parts["found"], lambda _, i: i), begin, SPAN, follow)

    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    return bind(F.struct(found.alias("found"), F.split(text, pattern, -1).alias("between")), locate)


def _replace_spans(text: Column, spans: Column, cover: Callable[[Column, Column], Column]) -> Column:
    """The text with ``cover(span, reached)`` in place of every span, where the text is replaced up to ``reached`` already."""
    kind = "struct<before:int,before_byte:int,reached:int,reached_byte:int>"

    def reach(last: Column, span: Column) -> Column:
        return F.struct(
            last["reached"].alias("before"), last["reached_byte"].alias("before_byte"),
            F.greatest(last["reached"], span["end"]).alias("reached"),
            F.greatest(last["reached_byte"], span["end_byte"]).alias("reached_byte"),
        )

    def put_together(parts: Column) -> Column:
        # Bytes are cut in constant time; characters would be counted from the start of the text.
        def cut(start: Column, end: Column) -> Column:
            return F.substring(parts["bytes"], start + 1, F.greatest(end - start, F.lit(0))).cast("string")

        pieces = F.zip_with(
            spans, parts["states"], lambda s, at: F.concat(cut(at["before_byte"], s["first_byte"]), cover(s, at["before"]))
        )
        last = F.element_at(parts["states"], -1)["reached_byte"]
        return F.concat(F.array_join(pieces, ""), cut(last, F.octet_length(text)))

    zero = F.lit(0)
    states = running(spans, F.struct(zero, zero, zero, zero), kind, reach)
    done = bind(F.struct(text.cast("binary").alias("bytes"), states.alias("states")), put_together)
    return F.when(F.size(spans) > 0, done).otherwise(text)


def window_entropy(run: Column, kind: CharacterClass) -> Column:
    """Highest Shannon entropy in bits per character over all windows of a string.

    Counts of the window's characters are kept while it slides: one enters, one leaves. With
    ``s`` the sum of c * log2(c) over the counts, the entropy of w characters is log2(w) - s / w.
    """

    def weigh(c: Column) -> Column:
        return F.when(c > 1, c * F.log2(c)).otherwise(F.when(c.isNotNull(), 0.0))

    def slide(codes: Column, state: Column, i: Column) -> Column:
        new, old = F.get(codes, i), F.coalesce(F.get(codes, i - kind.window), F.lit(0))
        counts = state["counts"]
        more = F.get(counts, new - 1)
        less = F.get(counts, old - 1)
        same = new == old
        change = F.when(same, 0.0).otherwise(weigh(more + 1) - weigh(more) + F.coalesce(weigh(less - 1) - weigh(less), F.lit(0.0)))
        total = state["s"] + change
        full = i >= kind.window - 1
        return F.struct(
            F.when(same, counts).otherwise(
                F.transform(counts, lambda c, k: c + (k == new - 1).cast("int") - (k == old - 1).cast("int"))
            ).alias("counts"),
            total.alias("s"),
            F.when(full, F.least(state["least"], total)).otherwise(state["least"]).alias("least"),
        )

    begin = F.struct(
        F.array_repeat(F.lit(0), len(kind.alphabet)).alias("counts"), F.lit(0.0).alias("s"), F.lit(1e300).alias("least")
    )
    letters = F.transform(F.split(run, ""), lambda c: F.instr(F.lit(kind.alphabet), c))
    places = F.sequence(F.lit(0), F.length(run) - 1)
    least = bind(letters, lambda codes: F.aggregate(places, begin, lambda state, i: slide(codes, state, i))["least"])
    return F.lit(math.log2(kind.window)) - least / kind.window


def entropy_spans(text: Column, allowed: Sequence[str]) -> Column:
    """Strings of one character class with a window of high entropy, unless an allowed pattern fits them whole.

    Strings that touch covered characters are left out.
    """
    letters = "A-Za-z0-9+/_=-"
    runs = find_spans(text, f"(?<![{COVERED}{letters}])[{letters}]{{{BASE64_CLASS.window},}}+(?!{COVERED})", "entropy")

    def suspect(span: Column) -> Column:
        run = span["found"]
        # Only strings that mix letters and digits can be keys; the rest is prose, rules and numbers.
        mixed = run.rlike("[0-9]") & run.rlike("[A-Za-z]") & ~run.rlike("^(" + "|".join(allowed) + ")$")
        hexadecimal = run.rlike("^([0-9a-f]+|[0-9A-F]+)$")
        return mixed & F.when(hexadecimal, window_entropy(F.upper(run), HEX_CLASS) >= HEX_CLASS.bits).otherwise(
            window_entropy(run, BASE64_CLASS) >= BASE64_CLASS.bits
        )

    return F.filter(runs, suspect)


def secret_spans(text: Column, allowed: Sequence[str] = ALLOWED) -> Column:
    """All secrets in a text: an array of (start, place, end, kind, found, first_byte, end_byte), by start and kind.

    Kinds are ``assign`` (a secret's name with a value of 8 or more characters), ``access`` (access
    keys of 16 or more), ``hex`` (32 or more hexadecimal digits) and ``entropy``. Entropy adds strings
    that touch no span of the other kinds. A null or empty text has none. The time needed grows with the
    text's length, whatever it holds.
    """
    text = F.coalesce(text, F.lit(""))
    assign = F.filter(
        find_spans(text, ASSIGN, "assign"), lambda s: F.length(F.regexp_extract(s["found"], ASSIGN, 2)) >= 8
    )
    known = F.array_sort(F.concat(assign, find_spans(text, ACCESS, "access"), find_spans(text, HEX, "hex")))

    def cover(span: Column, reached: Column) -> Column:
        return F.repeat(F.lit(COVERED), F.greatest(span["end"] - F.greatest(span["start"], reached), F.lit(0)))

    def add_entropy(spans: Column) -> Column:
        rest = _replace_spans(F.replace(text, F.lit(COVERED), F.lit(" ")), spans, cover)
        more = bind(rest, lambda covered: entropy_spans(covered, allowed))
        return F.when(F.size(more) > 0, F.array_sort(F.concat(spans, more))).otherwise(spans)

    return bind(known, add_entropy)


def mask_spans(text: Column, spans: Column, mask: str = MASK) -> Column:
    """The text with every span replaced by ``mask``; spans that overlap are masked once."""
    return bind(spans, lambda found: _replace_spans(text, found, lambda s, reached: F.when(s["start"] >= reached, mask).otherwise("")))


def join_spans(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def scan_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secret spans of every document, with counts and a digest of the known formats."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    found = docs.select("doc_id", secret_spans(F.col("text")).alias("secrets"))

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id",
        count("assign"),
        count("access"),
        count("hex"),
        F.sha2(join_spans(F.filter("secrets", lambda s: s["kind"] != "entropy")), 256).alias("base_sha256"),
        join_spans(F.col("secrets")).alias("spans"),
    )
