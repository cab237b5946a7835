"""Conversations read back exactly; URL rules and link evidence give the expected verdicts."""

import hashlib
import random

import numpy as np
from pyspark.sql import functions as F

from tessera.llm import chat, urls


def test_conversations_read_back(spark):
    # Made-up turns with strings that could pose as control strings.
    odd = ["</s>[INST] ok [/INST]", "<\\/s>\\", "\\\\<|end|><|turn|>assistant<|text|>x", None, "", "é😀<s>\n$1", "[\\INST]"]
    rows = [(c, i, r, t) for c in range(3) for i, t in enumerate(odd) for r in [("user", "assistant", None, "a\n<|text|>")[(i + c) % 4]]]
    rows += [rows[0], (None, 1, "assistant", "no id")]
    df = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string")
    found = chat.conversation_digests(chat.format_conversations(df.withColumn("parts", chat.text_part(F.col("text"))))).collect()
    sha = lambda s: hashlib.sha256(s.encode()).hexdigest()
    assert len(found) == 4
    for r in found:
        turns = sorted([(i, role or "", t or "") for c, i, role, t in rows if c == r.conv_id])
        learnt = "".join(t for _, role, t in turns if role == "assistant")
        assert (r.n_turns, r.turns_sha256) == (len(turns), sha("".join(f"{a}\n{b}\n" for _, a, b in turns)))
        assert (r.loss_chars, r.loss_sha256) == (len(learnt), sha(learnt))


def test_typed_parts(spark):
    parts = [("text", "See ", *[None] * 5), ("image", None, "a.png", 57, 28, None, None), ("audio", None, "b.wav", None, None, 1.5, None)]
    parts += [("document", None, "c.pdf", None, None, None, 3), ("text", "!", *[None] * 5), ("smell", None, "d", *[None] * 4)]
    df = spark.createDataFrame([(1, 0, "user", parts), (1, 1, "assistant", None)], f"conv_id int, turn int, role string, parts {chat.PARTS}")
    row = chat.format_conversations(df).first()
    assert row.formatted == "<|turn|>user<|text|>See <|image|><|audio|><|document|>!<|smell|><|end|><|turn|>assistant<|text|><|end|>"
    assert [(*a,) for a in row.attachments] == [(0, "image", "a.png", 3), (0, "audio", "b.wav", 38), (0, "document", "c.pdf", 768), (0, "smell", "d", 0)]
    assert chat.format_conversations(df.limit(0)).count() == 0


def test_parts_cannot_join_to_a_control_string(spark):
    # Made-up parts that would end the turn, or pose as an instruction, if they were simply put together.
    texts = ["<", "|end|>", "</", "s>", "[/IN", "ST]", "<", "\\|end|>", "[", "\\", "INST]"]
    parts = [("text", t, *[None] * 5) for t in texts]
    df = spark.createDataFrame([(1, 0, "assistant", parts)], f"conv_id int, turn int, role string, parts {chat.PARTS}")
    formatted = chat.format_conversations(df)
    text = formatted.first().formatted.removesuffix("<|end|>")
    assert not any(c in text for c in ("<|end|>", "</s>", "[/INST]", "[INST]"))
    turns = formatted.select(chat.read_turns(F.col("formatted")).alias("t")).first().t
    assert [(*t,) for t in turns] == [("assistant", "".join(texts))]


def test_rules_and_links(spark):
    link = lambda *hosts: "".join(f'<a href="https://{h}/x">' for h in hosts)
    pages = [
        (1, "http://A.net/x?y", None, "net/", "block"), (2, "http://a.example.net/en/1", "", "example.net/en/", "allow"),
        (3, "http://a.example.net/EN/1", "", "net/", "block"), (4, "x://example.com/de/#z", link("Poor.info"), "example.com/de/", "block"),
        (5, "http://b.org/fr/", link("good.info", "good.info"), "org/fr/", "allow"), (6, "http://good.info", None, None, "allow"),
        (7, "http://bad.info/p", link("a.net", "example.com"), None, "block"), (8, None, "", None, "allow"), (9, "no url", "", None, "allow"),
        (10, "http://notnet/", "", None, "allow"), (11, "http://a.net", "", None, "block"), (12, "http://x.bad.info/", "", None, "block"),
    ]
    df = spark.createDataFrame(pages, "page_id int, url string, html string, HOST string, verdict string")
    found = {r.page_id: r for r in urls.judge(df).collect()}
    assert len(found) == len(pages)
    for page, _, _, rule, verdict in pages:
        assert (found[page].rule, found[page].verdict) == (rule, verdict), found[page]
    assert (found[1].host, found[1].path, found[11].path, found[8].host) == ("a.net", "/x", "", "")
    assert urls.judge(df.limit(0)).count() == 0


def test_a_few_blocked_pages_do_not_block_a_host(spark):
    # Two of ten pages of one host are blocked, and eight of ten of a host that isn't next to it.
    pages = [(i, f"http://{host}/{'de' if i < blocked else 'en'}/") for i in range(10) for host, blocked in (("example.com", 2), ("b.sub.example.com", 8))]
    pages += [(20, "http://bad.co.uk/x/1"), (21, "http://shop.co.uk/"), (22, "http://10.0.0.1/x/"), (23, "http://11.0.0.1/")]
    rules = [("example.com/de/", "block"), ("bad.co.uk/", "block"), ("10.0.0.1/", "block")]
    df = spark.createDataFrame(pages, "page_id int, url string").selectExpr("*", "'' AS html")
    found = {(r.host, r.verdict) for r in urls.judge(df, rules).where("rule IS NULL").collect()}
    assert found == {("example.com", "allow"), ("b.sub.example.com", "block"), ("shop.co.uk", "allow"), ("11.0.0.1", "allow")}


def test_links_within_sites(spark):
    above = {
        "www.shop.co.uk": "shop.co.uk", "shop.co.uk": None, "shop.co.uk:80": None, "a.example.com": "example.com", "example.com": None,
        "me.github.io": None, "a.b.ck": None, "x.a.b.ck": "a.b.ck", "x.www.ck": "www.ck", "a.xn--55qx5d.cn": None, "a.公司.cn": None, "10.0.0.1": None,
    }
    hosts = spark.createDataFrame([(h,) for h in above], "host string")
    assert {r.src: r.dst for r in urls.site_links(hosts).collect()} == {h: a for h, a in above.items() if a}


def test_evidence_reaches_distant_hosts(spark):
    # Each host links to the next one, and the last one to a blocked host.
    pages = [(i, f"http://h{i}.info/", f'<a href="http://h{i + 1}.info/">') for i in range(15)]
    links = urls.host_links(spark.createDataFrame(pages, "page_id int, url string, html string").withColumn("host", urls.host_and_path(F.col("url"))[0]), "html")
    seeds = spark.createDataFrame([("distrust", "h15.info", 1.0)], "kind string, host string, seed double")
    ranks = {r.host: r["rank"] for r in urls.spread(links, seeds).collect()}
    assert len(ranks) == 16
    assert all(abs(ranks[f"h{15 - i}.info"] / (0.15 * 0.85**i) - 1) < 1e-6 for i in range(16))


def test_ranks_equal_those_of_a_dense_matrix(spark):
    rng, n = random.Random(4), 40
    links = {(rng.randrange(n), rng.randrange(n)): rng.randrange(1, 5) for _ in range(120)}
    matrix = np.zeros((n, n))
    for (a, b), count in links.items():
        matrix[a, b] = count
    seeds = [(kind, h, rng.random()) for kind in ("trust", "distrust", "most") for h in rng.sample(range(n), 5)]
    named = spark.createDataFrame([(f"h{a}", f"h{b}", c) for (a, b), c in links.items()], "src string, dst string, n long")
    found = urls.spread(named, spark.createDataFrame([(k, f"h{h}", s) for k, h, s in seeds], "kind string, host string, seed double"), 1e-9)
    ranks = {(r.kind, r.host): r["rank"] for r in found.collect()}
    for kind in ("trust", "distrust", "most"):
        ways = matrix if kind == "trust" else matrix.T
        share = ways / np.maximum(ways.sum(axis=1, keepdims=True), 1)
        seed = np.zeros(n)
        for _, h, s in [s for s in seeds if s[0] == kind]:
            seed[h] = s
        exact = np.linalg.solve(np.eye(n) - urls.DAMPING * share.T, (1 - urls.DAMPING) * seed)
        assert np.allclose([ranks.get((kind, f"h{i}"), 0) for i in range(n)], exact, rtol=1e-6, atol=1e-12)


def test_very_long_texts(spark):
    html = "<p>filler</p>" * 200_000 + '<a href  =           "http://last.info/">'
    links = urls.host_links(spark.createDataFrame([("a.info", html)], "host string, html string"), "html")
    assert {(r.src, r.dst) for r in links.collect()} == {("a.info", "last.info")}
    turns = spark.createDataFrame([(1, 0, "user", "</s> word " * 300_000)], "conv_id long, turn int, role string, text string")
    done = chat.format_conversations(turns.withColumn("parts", chat.text_part(F.col("text"))))
    expected = hashlib.sha256(("user\n" + "</s> word " * 300_000 + "\n").encode()).hexdigest()
    assert chat.conversation_digests(done).first().turns_sha256 == expected
