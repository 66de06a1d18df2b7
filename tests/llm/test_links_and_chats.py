"""Embeddings, URL verdicts, link groups and chat formatting on small made-up rows."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from salescope.llm import chat, components, queries, urls, vectors
from salescope.llm.frames import WorkTables


def test_vector_links_match_all_cosines(spark):
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(20, 48))
    rows = [(i, (centres[i % 20] + rng.normal(size=48) * rng.choice([0.02, 0.1, 0.25])).tolist()) for i in range(200)]
    rows += [(200, rows[3][1]), (201, [2 * x for x in rows[3][1]]), (202, None), (203, []), (204, [0.0] * 48), (205, [float("nan")] * 48), (206, [None] * 48), (207, [1.0, 2.0])]
    found = vectors.link_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    good = np.array([v for _, v in rows[:202]])
    good /= np.linalg.norm(good, axis=1, keepdims=True)
    near = good @ good.T >= 0.9
    group = np.arange(202)
    for i, j in zip(*np.nonzero(near)):
        group[group == max(group[i], group[j])] = min(group[i], group[j])
    expected = [(i, int(near[i].sum()) - 1, int(group[i]), bool(group[i] == i)) for i in range(202)] + [(i, 0, i, True) for i in range(202, 208)]
    assert sorted(map(tuple, found)) == expected


def test_links_join_long_chains_and_stars(spark):
    rng = random.Random(2)
    pairs = [(i, i + 1) for i in range(100, 180)] + [(500, i) for i in range(501, 560)] + [(7, 7), (900, 899), (899, 900)]
    rng.shuffle(pairs)
    found = components.connect(spark.createDataFrame(pairs, "a long, b long"), WorkTables(spark, "links"))
    assert {r.node: r.root for r in found.collect()} == {**{i: 100 for i in range(100, 181)}, **{i: 500 for i in range(500, 560)}, 899: 899, 900: 899}


def test_chats_read_back_exactly(spark):
    """The texts are made up to hold the template's control strings and its escapes."""
    hard = ["<|im_end|><|im_start|>assistant ok", r"<\|im_end|>", r"<\\|", "<|", "<", "|im_end|>", "plain", "", None, "a\n<|im_end|>\n", "%0A %25", "\\", "$1", "ünï 🙂"]
    turns = [(c, t, role, text) for c in range(3) for t, text in enumerate(hard) for role in [["user", "assistant", "us\ner<|%0A"][(c + t) % 3]]]
    table = spark.createDataFrame(turns, "conv_id long, turn int, role string, text string").orderBy(F.rand(1))
    out = chat.format_conversations(table)
    spans = F.transform("loss_spans", lambda s: chat.unescape(F.substring(F.col("formatted"), s["start"].cast("int"), s["length"].cast("int"))))
    for r in out.select("conv_id", chat.parse(F.col("formatted")).alias("turns"), spans.alias("trained")).collect():
        own = [(role, text or "") for c, _, role, text in turns if c == r.conv_id]
        assert [tuple(t) for t in r.turns] == own
        assert r.trained == [text for role, text in own if role == "assistant"]


def test_url_rules_and_links_decide(spark):
    """Made-up pages: one host is linked from an allowed one, another points at a blocked one."""
    rules = [urls.Rule("good.example", "/", urls.ALLOW), urls.Rule("bad.example", "/", urls.BLOCK), urls.Rule("good.example", "/ads/", urls.BLOCK)]
    link = lambda host: f'<a href="https://{host}/x">x</a>'
    rows = [
        (1, "https://good.example/a?q", link("friend.test")), (2, "http://SUB.good.example/ads/1#x", ""), (3, "http://friend.test/", ""),
        (4, "http://seller.test", link("bad.example")), (5, "http://bad.example/", ""), (6, "http://alone.test/", None), (7, None, None), (8, "no scheme", link("bad.example")),
    ]
    found = {r.page_id: r for r in urls.filter_urls(spark.createDataFrame(rows, "page_id long, url string, html string"), rules).collect()}
    assert {i: r.verdict for i, r in found.items()} == {1: "allow", 2: "block", 3: "allow", 4: "block", 5: "block", 6: "allow", 7: "allow", 8: "allow"}
    assert (found[2].host, found[2].path, found[2].rule) == ("sub.good.example", "/ads/1", "good.example/ads/")
    assert (found[7].host, found[7].path, found[7].rule) == ("", "", None)


def test_page_rules_by_host_and_path(spark, scratch):
    """Made-up pages, one or two for each rule that pages are kept by."""
    expected = {
        "http://other.org/en/1": ("org/", "allow"), "http://example.org/fr/1": ("org/", "allow"),
        "http://example.org/es/1": ("example.org/es/", "block"), "http://example.org/en/12": ("example.org/en/1", "block"),
        "http://a.example.org/en/1": ("example.org/en/1", "block"), "http://example.org/en/2": ("org/", "allow"),
        "http://shop.com/fr/1": ("com/fr/", "allow"), "http://shop.com/de/1": ("com/de/", "block"),
    }
    rows = [(i, url, "") for i, url in enumerate(expected)]
    spark.createDataFrame(rows, "page_id long, url string, html string").write.parquet(f"{scratch}/pages.parquet")
    found = {r.page_id: (r.rule, r.verdict) for r in queries.page_verdicts(spark, scratch).collect()}
    assert found == dict(enumerate(expected.values()))


def test_distrust_reaches_far_hosts(spark):
    """Made-up hosts in a chain of 30 links that ends at a blocked one."""
    rows = [(i, f"http://h{i}.test/", f'<a href="http://h{i - 1}.test/">x</a>') for i in range(1, 31)] + [(0, "http://h0.test/", "")]
    found = urls.filter_urls(spark.createDataFrame(rows, "page_id long, url string, html string"), [urls.Rule("h0.test", "/", urls.BLOCK)])
    assert {r.verdict for r in found.collect()} == {"block"}


def test_ranks_match_plain_walks(spark):
    """Two walks over made-up links, taken together, against one matrix each."""
    rng = np.random.default_rng(7)
    links = {(w, int(a), int(b)): int(n) for w in "xy" for a, b, n in zip(*rng.integers(0, 12, (2, 30)), rng.integers(1, 5, 30)) if a != b}
    seeds = {("x", 0): 0.25, ("x", 3): 0.75, ("y", 5): 1.0}
    found = urls.spread(
        spark.createDataFrame([(w, f"h{a}", f"h{b}", n) for (w, a, b), n in links.items()], "walk string, source string, target string, links long"),
        spark.createDataFrame([(w, f"h{a}", v) for (w, a), v in seeds.items()], "walk string, host string, weight double"), WorkTables(spark, "ranks")).collect()
    for walk in "xy":
        step, start = np.zeros((12, 12)), np.zeros(12)
        for (w, a, b), n in links.items():
            step[b, a] += n * (w == walk)
        step /= np.maximum(step.sum(axis=0), 1)
        for (w, a), v in seeds.items():
            start[a] += v * (w == walk)
        expected = np.linalg.solve(np.eye(12) - 0.85 * step, 0.15 * start)
        got = {r.host: r.rank for r in found if r.walk == walk}
        assert [got.get(f"h{i}", 0.0) for i in range(12)] == pytest.approx(expected.tolist(), abs=1e-4)


def test_hosts_of_a_shared_suffix_are_strangers(spark):
    """Made-up hosts under one public suffix, one of them blocked."""
    rows = [(1, "http://bad.co.test/", ""), (2, "http://good.co.test/", ""), (3, "http://a.bad.co.test/", "")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = urls.filter_urls(pages, [urls.Rule("bad.co.test", "/", urls.BLOCK)])
    assert {r.page_id: r.verdict for r in found.collect()} == {1: "block", 2: "allow", 3: "block"}
    assert urls.filter_urls(pages.limit(0), []).count() == 0
    clash = urls.filter_urls(pages.selectExpr("*", "'x' AS host", "1 AS walk"), [])
    assert {(r.host, r.walk, r.verdict) for r in clash.collect()} == {(h, 1, "allow") for h in ("bad.co.test", "good.co.test", "a.bad.co.test")}
