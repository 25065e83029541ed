"""Site rules and terms of URLs."""

import random
import re

from farelens.llm.url_filter import filter_urls, term_hits

# Host names made up for the test after the vocabulary was written; no term was added for them.
SPAM_HOSTS = (
    "lucky-slots", "best-poker-bonus", "online-roulette", "royal-bingo", "buy-cialis-now", "discount-pharmacy", "generic-meds",
    "hot-singles", "live-webcam-girls", "nude-pics", "instant-payday-cash", "banner-exchange", "popup-traffic", "bulk-spam-mailer",
    "crypto-giveaway", "replica-watches", "diet-miracle", "sports-wager", "click-adserver", "torrent-hub",
)
PLAIN_HOSTS = (
    "adult-education", "shop.adult-literacy", "dairy-farm", "race-track", "free-library", "best-online-shop", "essex-council",
    "win-win-mediation", "serial-port-guide", "city-pharmacy", "x", "play.chess-club", "live.weather", "mail.university",
)


def test_rules_and_terms(spark):
    cases = {
        "HTTP://WWW.Example.com/en/1?x": ("www.example.com", "/en/1", "www.example.com/en/", "allow"),
        "http://a.example.com/en/#t": ("a.example.com", "/en/", "example.com/en/", "block"),
        "https://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "https://x.net/es/": ("x.net", "/es/", "net/es/", "block"),
        "https://x.com": ("x.com", "", None, "allow"),
        "https://x.org/casino-POKER": ("x.org", "/casino-POKER", None, "block"),
        "https://x.org/casino/casino": ("x.org", "/casino/casino", None, "allow"),
        "https://x.org/?q=xxx": ("x.org", "/", None, "block"),
        "no scheme": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(cases)], "page_id long, url string, host string")
    rows = filter_urls(pages).orderBy("page_id").collect()
    assert [(r.host, r.path, r.rule, r.verdict) for r in rows] == list(cases.values())


def test_terms_need_boundaries():
    assert term_hits("http://essex.org/sexy1/nude_art", ("xxx",), ("sex", "sexy", "nude")) == (0, 1)


def test_spam_host_names_are_blocked_and_plain_ones_are_not(spark):
    hosts = SPAM_HOSTS + PLAIN_HOSTS
    pages = spark.createDataFrame([(i, f"https://www.{h}.test/en/7?page=2&ref=x") for i, h in enumerate(hosts)], "page_id long, url string")
    blocked = {hosts[r.page_id] for r in filter_urls(pages).where("verdict = 'block'").collect()}
    assert not blocked & set(PLAIN_HOSTS)
    assert len(blocked) >= 0.8 * len(SPAM_HOSTS), set(SPAM_HOSTS) - blocked


def test_hits_equal_a_search_word_by_word():
    strict, soft, named, beside = ("xxx", "porn"), ("bet", "bets", "sex"), ("ad", "ads"), ("free", "x", "24")
    rnd = random.Random(4)
    pieces = [*strict, *soft, *named, *beside, "essex", "a", "é", "BET", "-", "-", "_", ".", ".", "/", "?", "#", "://", ""]
    for _ in range(5000):
        url = "".join(rnd.choices(pieces, k=rnd.randint(0, 12)))
        url = rnd.choice(("http://", "")) + url
        words = set(re.split("[^a-z0-9]+", url.lower()))
        weak = words & set(soft)
        host = re.split("[/?#]", url.lower().split("://", 1)[1])[0] if "://" in url else ""
        for label in host.split("."):
            inside = set(re.split("[^a-z0-9]+", label))
            if inside & {*soft, *named}:
                weak |= inside & {*soft, *named, *beside}
        assert term_hits(url, strict, soft, named, beside) == (len(words & set(strict)), len(weak)), url
