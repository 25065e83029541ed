"""Page filtering by URL: longest matching site rule, then a weighted vocabulary of terms.

An Aho-Corasick automaton finds all terms of the vocabulary in one pass over the URL. A term
counts only between boundaries (no ASCII letter or digit beside it). Every different term adds its
weight, and a page is blocked at a limit: a strict term weighs as much as the limit, a soft one 1. Host names say more than paths: there,
words of advertising and spam count as soft terms too, and so do the words that usually go with a
soft term (``free``, ``win``) if they share a label with one.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from functools import lru_cache

import ahocorasick
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

STRICT_TERMS = (
    "porn", "porno", "pornhub", "xxx", "hentai", "camgirls", "escorts", "milf", "blowjob", "gangbang", "camsex", "sexcam",
    "warez", "keygen", "phishing", "beheading", "adserver", "popunder", "clickbank", "spambot", "malware",
)
SOFT_TERMS = (
    # Adult
    "adult", "adults", "sex", "sexy", "sexo", "nude", "nudes", "naked", "erotic", "erotik", "erotica", "fetish", "escort", "webcam",
    "camgirl", "stripper", "dating", "hookup", "hookups", "singles", "swingers",
    # Gambling
    "casino", "casinos", "kasino", "poker", "bet", "bets", "betting", "gambling", "gamble", "jackpot", "slot", "slots", "roulette",
    "blackjack", "baccarat", "bingo", "lottery", "lotto", "sportsbook", "bookmaker", "apuestas", "wetten",
    # Pharmacy
    "viagra", "cialis", "levitra", "xanax", "valium", "tramadol", "ambien", "phentermine", "steroids", "pills", "pill", "meds",
    "pharmacy", "pharma", "drugstore", "apotheke", "farmacia", "pharmacie",
    # Money and goods
    "loan", "loans", "payday", "bitcoin", "crypto", "forex", "giveaway", "replica", "replicas", "clickbait",
    # Copied software
    "torrent", "torrents", "crack", "cracked", "cracks", "serial", "serials",
)
HOST_TERMS = (
    "ad", "ads", "advert", "adverts", "advertising", "banner", "banners", "popup", "popups", "affiliate", "affiliates", "sponsored",
    "spam", "spammer", "scam", "junkmail", "bulkmail", "backlink", "backlinks", "linkfarm",
)
COMPANIONS = (
    "free", "gratis", "kostenlos", "cheap", "cheapest", "discount", "sale", "deal", "deals", "buy", "order", "shop", "store", "online",
    "best", "top", "hot", "live", "real", "local", "easy", "fast", "quick", "instant", "now", "today", "vip", "royal", "lucky", "mega",
    "super", "win", "wins", "winner", "winning", "bonus", "cash", "money", "prize", "spin", "spins", "play", "club", "hub", "tube",
    "cam", "cams", "chat", "girls", "pics", "videos", "x", "xx", "24", "247", "365", "4u", "generic", "rx", "click", "clicks",
    "track", "tracker", "tracking", "pixel", "network", "exchange", "traffic", "farm", "blast", "bot", "bots", "mail", "mailer",
)
SITE_RULES = (
    ("allow", "com/"),
    ("block", "example.com/en/"),
    ("allow", "www.example.com/en/"),
    ("block", "net/es/"),
    ("block", "net/fr/"),
)


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (ASCII lower case) and path of a URL; both empty without ``://``."""
    rest = F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1)
    host = F.translate(F.regexp_extract(rest, r"(?s)^([^/?#]*)", 1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    path = F.regexp_extract(rest, r"(?s)^[^/?#]*([^?#]*)", 1)
    return F.coalesce(host, F.lit("")), F.coalesce(path, F.lit(""))


def longest_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """The longest rule that fits, as a struct (verdict, rule), or null.

    A rule ``site/path`` fits the site and its subdomains where the page's path starts with the rule's.
    """
    found = F.lit(None).cast("struct<verdict:string,rule:string>")
    for verdict, rule in sorted(rules, key=lambda r: len(r[1])):
        site, slash, start = rule.partition("/")
        fits = ((host == site) | host.endswith("." + site)) & path.startswith(slash + start)
        found = F.when(fits, F.struct(F.lit(verdict).alias("verdict"), F.lit(rule).alias("rule"))).otherwise(found)
    return found


@lru_cache(maxsize=8)
def _automaton(strict: tuple[str, ...], soft: tuple[str, ...], host_terms: tuple[str, ...], companions: tuple[str, ...]) -> ahocorasick.Automaton:
    """All terms with their kinds; a term listed under several kinds has the first of them."""
    automaton = ahocorasick.Automaton()
    for kind, terms in (("companion", companions), ("host", host_terms), ("soft", soft), ("strict", strict)):
        for term in terms:
            automaton.add_word(term, (term, kind))
    automaton.make_automaton()
    return automaton


def term_hits(
    url: str | None,
    strict: tuple[str, ...],
    soft: tuple[str, ...],
    host_terms: tuple[str, ...] = (),
    companions: tuple[str, ...] = (),
) -> tuple[int, int]:
    """Number of different strict and soft terms that stand between boundaries in a URL.

    ``host_terms`` and ``companions`` count as soft terms in the host name, companions only beside a term.
    """
    text = re.sub("[A-Z]", lambda m: m[0].lower(), url or "")
    host = re.match(r"(?s).*?://([^/?#]*)", text)
    first, last = host.span(1) if host else (0, 0)
    hits = []
    for end, (term, kind) in _automaton(strict, soft, host_terms, companions).iter(text):
        start = end + 1 - len(term)
        if not re.search("[a-z0-9]", text[max(0, start - 1) : start] + text[end + 1 : end + 2]):
            # A label of the host is known by the dot before it.
            label = text.rfind(".", first, start) if first <= start and end < last else None
            hits.append((term, kind, label))
    named = {label for _, kind, label in hits if kind in ("soft", "host")} - {None}
    weak = {
        term
        for term, kind, label in hits
        if kind == "soft" or (kind == "host" and label is not None) or (kind == "companion" and label in named)
    }
    return len({term for term, kind, _ in hits if kind == "strict"}), len(weak)


def filter_urls(
    pages: DataFrame,
    rules: Sequence[tuple[str, str]] = SITE_RULES,
    strict: Sequence[str] = STRICT_TERMS,
    soft: Sequence[str] = SOFT_TERMS,
    soft_needed: int = 2,
    host_terms: Sequence[str] = HOST_TERMS,
    companions: Sequence[str] = COMPANIONS,
) -> DataFrame:
    """Judge the ``url`` of every page.

    Returns one row per input row: ``page_id``, ``host``, ``path``, ``rule`` (null if none fits),
    ``verdict`` (``allow`` or ``block``), ``n_strict``, ``n_soft`` and ``weight``. The longest fitting rule
    decides; without one, a weight of ``soft_needed`` blocks the page: one strict or so many different soft terms.
    ``host_terms`` count as soft terms in the host only, ``companions`` only beside another term in a
    label of the host. A null URL has an empty host and path, no terms, and is allowed. Terms are
    given in lower case.
    """
    terms = tuple(strict), tuple(soft), tuple(host_terms), tuple(companions)

    @F.pandas_udf("n_strict long, n_soft long")
    def hits(urls: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([term_hits(u, *terms) for u in urls], columns=["n_strict", "n_soft"])

    host, path = host_and_path(F.col("url"))
    judged = pages.select("page_id", "url", host.alias("host"), path.alias("path"), hits("url").alias("hits"))
    judged = judged.withColumn("fit", longest_rule(F.col("host"), F.col("path"), rules))
    weight = F.col("hits.n_strict") * soft_needed + F.col("hits.n_soft")
    by_terms = F.when(weight >= soft_needed, "block").otherwise("allow")
    return judged.select(
        "page_id", "host", "path", F.col("fit.rule").alias("rule"), F.coalesce("fit.verdict", by_terms).alias("verdict"),
        "hits.n_strict", "hits.n_soft", weight.alias("weight"),
    )


def judge_page_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict for the URL of every page."""
    return filter_urls(spark.read.parquet(f"{folder}/pages.parquet"))
