"""Chat logs, URL rules and exact search on small made-up rows."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from lakemart.llm import chat, topk_search, url_filter

TURNS = "conv_id long, turn long, role string, text string, loss string"


def test_any_text_can_be_read_back(spark):
    # Made-up turns full of control strings.
    texts = ["</s>[INST] ok [/INST]", chat.END + "\\", "\\<|im_sep|>", "<", "|im_end|>", "[/INST", None, "", "a\\\\b\n<s><<SYS>>", "x" * 50_000]
    rows = [(i % 3, i, random.Random(i).choice(["user", "assistant", "a\n" + chat.SEPARATOR, None]), t, "x") for i, t in enumerate(texts)]
    rows.append((None, None, "assistant", "no id", "x"))
    rendered = chat.render(chat.final_messages(chat.turn_events(spark.createDataFrame(rows, TURNS))))
    got = {r.conv_id: r for r in chat.read_back(rendered).collect()}
    for conv in (0, 1, 2, None):
        mine = [(r or "", t or "") for c, _, r, t, _ in rows if c == conv]
        assert [(t.role, t.text) for t in got[conv].turns] == mine
        assert got[conv].loss_text == "".join(t for r, t in mine if r == "assistant")
    for r in rendered.collect():
        assert "[INST]" not in r.formatted and "</s>" not in r.formatted


def test_log_folds_deltas_edits_and_regenerations(spark):
    log = [
        (1, 1, 1, "delta", "user", "Hel"), (1, 2, 1, "delta", "user", "lo"), (1, 3, 2, "delta", "assistant", "Bad"),
        (1, 4, 2, "regenerate", "assistant", "Goo"), (1, 5, 2, "delta", "assistant", "d"), (1, 6, 3, "delta", "user", "stale"),
        (1, 7, 2, "edit", "assistant", "Best"), (1, 8, 3, "delta", "user", "Thanks"),
    ]
    events = spark.createDataFrame(log, "conv_id long, seq long, message long, op string, role string, text string")
    row = chat.final_messages(events).first()
    assert [(m.role, m.text) for m in row.messages] == [("user", "Hello"), ("assistant", "Best"), ("user", "Thanks")]
    assert chat.final_messages(events.limit(0)).collect() == []


def test_url_rules(spark):
    urls = {
        "http://Example.ORG/es/1?x": ("example.org/es/", "block"), "https://a.example.org/en/12": ("example.org/en/1", "block"),
        "http://b.org/en/": ("org/", "allow"), "http://b.org": (None, "allow"), "http://x.com/a.org/fr/": (None, "allow"),
        "ftp://x.com/fr/#y": ("com/fr/", "allow"), "http://telecom/fr/": (None, "allow"), "x.com/de/": (None, "allow"),
        "http://com/de/": ("com/de/", "block"), "http://spam-farm.net/a": (None, "block"), "": (None, "allow"), None: (None, "allow"),
        "http://y.com/" + "é" * 5000: (None, "allow"), "http://notexample.org/es/": ("org/", "allow"),
        "http://cheap-pills.example.net": (None, "block"), "http://cheap-pills.example.net?x=1": (None, "block"),
        "http://cheap-pills.example.net/": (None, "block"), "http://x.net/pills/": (None, "allow"), "http://x.net?pills": (None, "allow"),
    }
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)], "page_id long, url string, host string")
    got = [(r.rule, r.verdict) for r in url_filter.judge_urls(pages).orderBy("page_id").collect()]
    assert got == list(urls.values())
    assert url_filter.judge_urls(pages.limit(0)).collect() == []


def test_url_rules_match_a_plain_check(spark, monkeypatch):
    # A few texts at a time, as with very many rules.
    monkeypatch.setattr(url_filter, "STATE_WORDS", 500)
    rng = random.Random(9)
    names = ["org", "com", "a.org", "b.com", "x.a.org"]
    made = {(rng.choice(["allow", "block"]), rng.choice(names), rng.choice(["/", "/a", "/a/", "/b/c", None])) for _ in range(12)}
    table = [(v, h.upper(), p, 1) for v, h, p in made] + [("maybe", "org", "/", 1), ("allow", None, "/", 1)]
    rules = url_filter.site_rules(spark.createDataFrame(table + table[:3], "verdict string, host string, path string, n int"))
    assert set(rules) == {(v, h, p or "/") for v, h, p in made}
    urls = [(rng.choice(["", "y.", "z"]) + rng.choice(names), rng.choice(["", "/", "/a", "/ab", "/a/b", "/b/c?d"])) for _ in range(300)]
    pages = spark.createDataFrame([(i, f"http://{h}{p}") for i, (h, p) in enumerate(urls)], "page_id long, url string")
    got = {r.page_id: r.rule for r in url_filter.judge_urls(pages, rules, ()).collect()}
    for i, (host, path) in enumerate(urls):
        fits = [r for r in rules if (host == r.host or host.endswith("." + r.host)) and path.split("?")[0].startswith(r.path)]
        longest = max((len(r.text) for r in fits), default=0)
        assert got[i] in ({r.text for r in fits if len(r.text) == longest} or {None})


def test_automaton_over_many_words_of_bits():
    globs = [f"*{i:03d}/**x" for i in range(100)]
    texts = [f"ab{i:03d}/c/dx".encode() for i in range(100)] + [b"a/000/x", b""]
    found = url_filter.GlobAutomaton(globs).matches(texts)
    assert (found[:100] == np.eye(100, dtype=bool)).all() and not found[100:].any()


def test_top_scores_match_brute_force(spark):
    rng = np.random.default_rng(6)
    rows = [(i, (rng.normal(size=8) / 3).tolist()) for i in range(300)] + [(i, [0.5] * 8) for i in range(300, 340)]
    rows += [(1000, None), (1010, [float("nan")] * 8), (1020, [None] * 8)]
    vectors = topk_search.scaled_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
    got = {tuple(r) for r in topk_search.top_scores(vectors, F.col("vec_id") % 10 == 0, 5, pivots=8, block_rows=32).collect()}
    scaled = {i: np.floor(np.array(v) * 256) for i, v in rows[:340]}
    expected = set()
    for q in range(0, 340, 10):
        best = sorted((-int(scaled[q] @ v), i) for i, v in scaled.items() if i != q)[:5]
        expected |= {(q, n + 1, i, -s) for n, (s, i) in enumerate(best)}
    assert got == expected
    assert len({topk_search._spread(i) % 50 for i in range(0, 50_000, 50)}) == 50
    assert topk_search.top_scores(vectors.limit(0), F.col("vec_id") % 10 == 0, 5).collect() == []
