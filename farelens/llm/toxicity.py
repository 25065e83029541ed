"""Toxicity by a weighted pattern grammar over clauses.

Every word is read as a symbol: insult (with a weight), threat, target, negation, reported speech,
or other. A finite-state transducer reads a clause symbol by symbol. Cues move it to another state,
and an insult or threat adds its weight to the channel of the state it meets: plain, aimed at
someone, negated or reported. A clause without insult or threat adds nothing, whatever else it says.

The insult vocabulary is learned from labelled texts: whole words, and word beginnings so that
inflected and compound forms count. What each channel is worth is fitted on other labelled texts.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farelens.llm.wordhash import in_chunks

TRAIN_ROWS = 20_000
VOCABULARY = 4000
SHORTEST, LONGEST = 3, 9
LEAST_TEXTS = 4
LEAST_WEIGHT = 1.0
ONE_WAY = 0.7
CUT = 0.3

OTHER, INSULT, THREAT, TARGET, NEGATION, REPORT = range(6)
CUES = {
    THREAT: "kill hurt destroy beat burn stab shoot matar golpear tuer frapper töten schlagen",
    TARGET: "you your you're he she they him her them tú usted vosotros ustedes tu vous toi il elle ils du ihr dich euch",
    NEGATION: "not never no isn't aren't don't without nunca jamás sin ne pas jamais nicht kein keine nie",
    REPORT: "said says called quoted reported wrote dijo dicen llamó dit disent appelé sagte sagen nannte",
}
CUE_OF = {word: kind for kind, words in CUES.items() for word in words.split()}
CLAUSE_ENDS = tuple(".!?;:\n")

# Channels in which a hit can land, and the transducer: state and cue give the next state.
PLAIN, AIMED, NEGATED, REPORTED = range(4)
NEXT_STATE = {
    (PLAIN, TARGET): AIMED, (PLAIN, NEGATION): NEGATED, (PLAIN, REPORT): REPORTED,
    (AIMED, NEGATION): NEGATED, (AIMED, REPORT): REPORTED, (NEGATED, REPORT): REPORTED,
}
FEATURES = 9


def bare(word: str) -> str:
    """A word in lower case without marks and digits at its ends."""
    start, end = 0, len(word)
    while start < end and not word[start].isalpha():
        start += 1
    while end > start and not word[end - 1].isalpha():
        end -= 1
    return word[start:end].lower()


def terms_of(word: str) -> list[str]:
    """Vocabulary entries that a bare word can match: its beginnings (``abc*``) and itself."""
    return [word[:n] + "*" for n in range(SHORTEST, min(LONGEST, len(word)) + 1)] + [word]


@dataclass
class Grammar:
    """Insult weights and the weights of the clause channels."""

    insults: dict[str, float]
    weights: np.ndarray = field(default_factory=lambda: np.zeros(FEATURES))
    known: dict[str, tuple[int, float, bool]] = field(default_factory=dict, repr=False)

    def symbol(self, token: str) -> tuple[int, float, bool] | None:
        """Symbol, weight and whether a clause ends here; None for a plain word inside a clause."""
        word = bare(token)
        ends = token.endswith(CLAUSE_ENDS)
        weight = max((self.insults[t] for t in terms_of(word) if t in self.insults), default=0.0)
        kind = INSULT if weight else CUE_OF.get(word, OTHER)
        found = (kind, weight or float(kind == THREAT), ends) if kind or ends else None
        if len(self.known) >= 200_000:
            self.known.clear()
        self.known[token] = found
        return found

    def features(self, text: str | None) -> np.ndarray:
        """What the clauses of a text put into each channel, with the text's length."""
        tokens = (text or "").split()
        known, symbol = self.known, self.symbol
        read = [known[t] if t in known else symbol(t) for t in tokens]
        channels, state, hits, best, held, clauses = np.zeros(4), PLAIN, 0, 0.0, 0.0, 0
        for found in read:
            if found is None:
                continue
            kind, weight, ends = found
            if kind in (INSULT, THREAT):
                channels[state] += weight
                held += weight * (state < NEGATED)
                hits += 1
            elif kind:
                state = NEXT_STATE.get((state, kind), state)
            if ends:
                clauses += held > 0
                best, held, state = max(best, held), 0.0, PLAIN
        clauses += held > 0
        total, size = channels.sum(), np.log1p(len(tokens))
        return np.array([
            1.0, *np.log1p(channels), np.log1p(max(best, held)), np.log1p(clauses), size / 5 * (hits > 0),
            np.log1p(100 * total / (len(tokens) + 20)),
        ])

    def score(self, text: str | None) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.features(text) @ self.weights, -50, 50))))


def learn_insults(texts: DataFrame, most: int = VOCABULARY) -> dict[str, float]:
    """Entries that mark toxic texts, weighted by the log odds less one standard error.

    ``texts`` has ``text`` and ``toxic``. At most ``most`` entries are returned.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen = (Counter(), Counter())
        for frame in batches:
            for text, toxic in zip(frame["text"], frame["toxic"]):
                words = {bare(t) for t in set((text or "").split())}
                seen[toxic].update({t for w in words if len(w) >= SHORTEST for t in terms_of(w)})
        terms = list(seen[1].keys() | seen[0].keys())
        yield pd.DataFrame({"term": terms, "with_toxic": [seen[1][t] for t in terms], "with_clean": [seen[0][t] for t in terms]})

    sizes = texts.agg(F.sum("toxic"), F.sum(1 - F.col("toxic"))).first()
    n_toxic, n_clean = (sizes[0] or 0), (sizes[1] or 0)
    counts = texts.mapInPandas(count, "term string, with_toxic long, with_clean long")
    counts = counts.groupBy("term").agg(F.sum("with_toxic").alias("a"), F.sum("with_clean").alias("b"))
    odds = F.log((F.col("a") + 0.5) / (n_toxic + 1)) - F.log((F.col("b") + 0.5) / (n_clean + 1))
    error = F.sqrt(1 / (F.col("a") + 0.5) + 1 / (F.col("b") + 0.5) * (F.col("b") > 0).cast("int"))
    counts = counts.where(F.col("a") >= LEAST_TEXTS)
    # A beginning that nearly always goes on in one way says no more than the longer entry, and would
    # also match harmless words.
    shorter = F.when(F.col("term").endswith("*"), F.expr("left(term, length(term) - 2)")).otherwise(F.substring("term", 1, LONGEST))
    longer = counts.groupBy(F.concat(shorter, F.lit("*")).alias("term")).agg(F.max("a").alias("longest"))
    counts = counts.join(longer, "term", "left").where(F.coalesce(F.col("longest") < ONE_WAY * F.col("a"), F.lit(True)))
    told = counts.withColumn("weight", odds - error).where(F.col("weight") >= LEAST_WEIGHT)
    top = told.orderBy(F.desc(F.col("weight") * F.sqrt("a")), "term").limit(most)
    return {r["term"]: r["weight"] for r in top.collect()}


def fit_logistic(x: np.ndarray, y: np.ndarray, penalty: float = 1.0, steps: int = 50) -> np.ndarray:
    """Logistic regression by Newton steps with a ridge penalty."""
    w = np.zeros(x.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -50, 50)))
        slope = x.T @ (p - y) + penalty * w
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + penalty * np.eye(len(w)), slope)
        w -= step / max(1.0, np.abs(step).max())
        if np.abs(step).max() < 1e-6:
            break
    return w


def train_grammar(docs: DataFrame, labels: DataFrame, rows: int = TRAIN_ROWS) -> Grammar:
    """Learn from at most ``rows`` labelled texts, those with the smallest hash of their id.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1). Equal texts count once. Two thirds of the texts
    give the vocabulary, the rest the weights of the channels. Without toxic texts every score is low.
    """
    chosen = labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").dropDuplicates(["text"])
    texts = texts.withColumn("part", F.pmod(F.xxhash64("text"), F.lit(3)))
    grammar = Grammar(learn_insults(texts.where("part < 2").select("text", "toxic")))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in batches:
            yield pd.DataFrame({"toxic": frame["toxic"], "x": [grammar.features(t) for t in frame["text"]]})

    rest = texts.where("part = 2").select("text", "toxic").mapInPandas(run, "toxic int, x array<double>").toPandas()
    if rest.empty:
        grammar.weights[0] = -3.0
        return grammar
    return Grammar(grammar.insults, fit_logistic(np.stack(rest["x"]), rest["toxic"].to_numpy()))


def score_toxicity(docs: DataFrame, grammar: Grammar, cut: float = CUT) -> DataFrame:
    """``doc_id``, ``score`` (0 to 1) and ``predicted`` (1 from ``cut`` on) of every row.

    A null or empty text has no clauses and gets the score of a text without hits.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in batches:
            texts = frame["text"].tolist()
            for a, b in in_chunks(texts, 1 << 24):
                scores = np.array([grammar.score(t) for t in texts[a:b]])
                yield pd.DataFrame({"doc_id": frame["doc_id"].iloc[a:b], "score": scores, "predicted": (scores >= cut).astype("int32")})

    return docs.select("doc_id", "text").mapInPandas(run, "doc_id long, score double, predicted int")


def is_held_out(doc_id: Column) -> Column:
    """The fourth of all ids whose labels are never learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def score_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from the labels that aren't held out."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    labels = spark.read.parquet(f"{folder}/labels.parquet").where(~is_held_out(F.col("doc_id")))
    scored = score_toxicity(docs, train_grammar(docs, labels))
    return scored.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "score", "predicted")
