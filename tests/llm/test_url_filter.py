"""Web addresses by rule and by character models, on addresses that are made up for these tests."""

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa

from fleetload.llm.url_filter import address_runs, calibrated_limit, judge_addresses, log_probabilities

RULES = {"com/": True, "example.com/en/": False, "www.example.com/en/": True, "net/es/": False}
SCHEMA = "page_id long, url string, rule string"


def signs(text: str) -> str:
    """The text as the models see it: letters in one case, digits alike, rare marks alike."""
    return "".join(x.lower() if x.isascii() and x.isalpha() else "0" if x.isascii() and x.isdigit() else x if x in "/.-" else "?" * len(x.encode())
                   for x in text)


def test_rules_and_address_parts(spark):
    urls = {
        "https://Shop.EXAMPLE.com/en/1": ("shop.example.com", "/en/1", "example.com/en/", "block"),
        "https://www.example.com/en/1?x=/es/": ("www.example.com", "/en/1", "www.example.com/en/", "allow"),
        "https://a.www.example.com/en/": ("a.www.example.com", "/en/", "www.example.com/en/", "allow"),
        "https://notexample.com/en/1#top": ("notexample.com", "/en/1", "com/", "allow"),
        "https://example.com/EN/1": ("example.com", "/EN/1", "com/", "allow"),
        "http://x.net/es/://a.com/": ("x.net", "/es/://a.com/", "net/es/", "block"),
        "http://x.com": ("x.com", "", None, None),
        "//x.com/": ("", "", None, None), "": ("", "", None, None), None: ("", "", None, None),
        "http://ÄX.com/ü\n": ("Äx.com", "/ü\n", "com/", "allow"),
    }
    rows = [(i, url, "extra") for i, url in enumerate(urls)]
    found = {r.page_id: r for r in judge_addresses(spark.createDataFrame(rows + rows[:1], SCHEMA), RULES).collect()}
    assert len(found) == len(rows)
    for i, (host, path, rule, verdict) in enumerate(urls.values()):
        assert (found[i].host, found[i].path, found[i].rule) == (host, path, rule)
        assert found[i].verdict == verdict or rule is None and found[i].verdict in ("allow", "block")


def test_runs_and_probabilities_equal_a_plain_count():
    texts = ["news.org/a-1", "news.org/b-22", "x", "", "Ünews"]
    runs, starts = address_runs(pa.array(["skipped", *texts, None])[1:])
    assert np.diff(starts).tolist() == [len(signs(x)) + 1 for x in [*texts, ""]]
    p = log_probabilities(np.bincount(runs, minlength=32**4))
    seen = Counter()
    padded = ["^^^" + signs(x) + "^" for x in [*texts, ""]]
    for text in padded:
        for at in range(3, len(text)):
            for size in range(4):
                seen[text[at - size : at + 1]] += 1

    def plain(context: str, sign: str) -> float:
        shorter = plain(context[1:], sign) if context else 1 / 32
        after = {k: n for k, n in seen.items() if len(k) == len(context) + 1 and k.startswith(context)}
        total = sum(after.values())
        return (after.get(context + sign, 0) + len(after) * shorter) / (total + len(after)) if total else shorter

    expected = [math.log(plain(t[at - 3 : at], t[at])) for t in padded for at in range(3, len(t))]
    np.testing.assert_allclose(p[runs], expected)
    np.testing.assert_allclose(np.exp(p).reshape(-1, 32).sum(axis=1), 1)


def test_limit_separates_best():
    steps = np.array([256, -256, 0, 512])
    assert calibrated_limit(steps, np.array([5, 0, 0, 9]), np.array([0, 7, 1, 0])) == 0.5
    assert calibrated_limit(steps, np.array([0, 0, 0, 0]), np.array([1, 1, 1, 1])) == 0


def test_unseen_addresses_are_told_apart(spark):
    draw = random.Random(3)
    good, bad = ["garden", "history", "physics", "cooking"], ["casino", "jackpot", "pills", "betting"]

    def url(words: list[str], end: str) -> str:
        return f"http://{draw.choice(words)}{draw.randrange(99)}.{end}/{draw.choice(words)}-{draw.choice(words)}/{draw.randrange(9999)}"

    rows = [(i, url(bad if i % 2 else good, "bad.test" if i % 2 else "good.test"), "") for i in range(1200)]
    rows += [(i, url(bad if i % 2 else good, "other.test"), "") for i in range(1200, 1600)]
    rows += [(1600, "http://other.test/" + "garden-" * 20_000, "")]
    found = judge_addresses(spark.createDataFrame(rows, SCHEMA), {"good.test/": True, "bad.test/": False}).where("rule is null").collect()
    assert len(found) == 401
    right = sum((r.verdict == "allow") == (r.page_id % 2 == 0) for r in found)
    assert right >= 380


def test_without_examples_or_rows(spark):
    one = spark.createDataFrame([(1, "http://x.org/a", "")], SCHEMA)
    assert judge_addresses(one, RULES).first().verdict == "allow"
    assert judge_addresses(one.limit(0), RULES).count() == 0
