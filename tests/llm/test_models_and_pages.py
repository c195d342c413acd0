"""Learned operators, corpus mixing and page extraction on small made-up rows."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from crashframe.llm import findings, mixing, pages, quality, secrets

WORDS = "river stone light garden winter carries under morning letter quiet".split()


def _text(rng: random.Random, good: bool) -> str:
    words = rng.choices(WORDS, k=rng.randint(20, 400))
    if not good:
        at = rng.randrange(len(words) - 15)
        words[at:at + 15] = [words[at]] * 15 if rng.random() < 0.5 else [w.upper() + "!!" for w in words[at:at + 15]]
    return " ".join(words)


def test_quality_network_finds_spoilt_passages(spark):
    rng = random.Random(1)
    rows = [(i, _text(rng, i % 3 > 0), int(i % 3 > 0)) for i in range(900)]
    docs = spark.createDataFrame([(i, t, "x") for i, t, _ in rows], "doc_id bigint, text string, id string")
    labels = spark.createDataFrame([(i, q) for i, _, q in rows if i < 600], "doc_id bigint, quality int")
    scored = quality.score(docs, quality.fit(docs, labels))
    found = {r.doc_id: r.quality_score for r in scored.collect()}
    right = [(found[i] >= quality.GOOD) == bool(q) for i, _, q in rows if i >= 600]
    assert np.mean(right) > 0.9
    assert scored.columns == [*docs.columns, "quality_score"]


def test_quality_scores_every_text_alike_in_any_company(spark):
    net = quality.train([_text(random.Random(i), i % 2 > 0) for i in range(64)], [i % 2 for i in range(64)], epochs=1)
    texts = [None, "", "a", "é" * 5000, "word " * 30_000, *(_text(random.Random(i), True) for i in range(20))]
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    together = [r.quality_score for r in quality.score(docs.coalesce(1), net).collect()]
    alone = [float(quality._forward(net, [quality.symbols((t or "").encode())])[0][0]) for t in texts]
    assert together == pytest.approx(alone, abs=1e-5) and together[0] == together[1]
    assert quality.score(docs.limit(0), net).count() == 0


def test_gradient_of_the_network():
    rng = np.random.default_rng(0)
    net = quality.train(["some text here", "OTHER!! TEXT!!"] * 4, [1, 0] * 4, epochs=1)
    batch, y = [quality.symbols(t) for t in (b"a first text " * 9, b"B!! " * 70, b"")], np.array([1, 0, 1], np.float32)
    for w in net.weights():
        w[...] = w.astype(np.float32)
    p, seen = quality._forward(net, batch)
    slopes = quality._gradient(net, seen, (p - y).astype(np.float32))

    def loss() -> float:
        q = quality._forward(net, batch)[0].astype(np.float64)
        return float(-(y * np.log(q) + (1 - y) * np.log(1 - q)).sum())

    for w, g in zip(net.weights(), slopes, strict=True):
        direction = rng.normal(size=w.shape).astype(np.float32) * (np.abs(g) > 0)
        step = 1e-3
        w += step * direction
        above = loss()
        w -= 2 * step * direction
        below = loss()
        w += step * direction
        assert (above - below) / (2 * step) == pytest.approx(float((g * direction).sum()), rel=0.1, abs=2e-2)


def test_raking_reaches_all_margins():
    cells = np.random.default_rng(2).integers(50, 500, (4, 3, 2)).astype(float)
    targets = [np.array([0.25] * 4), np.array([0.4, 0.3, 0.3]), np.array([0.5, 0.5])]
    p = mixing.rake(cells, targets, 0.3)
    for axis, target in enumerate(targets):
        kept = (cells * p).sum(axis=tuple(a for a in range(3) if a != axis))
        assert kept / kept.sum() == pytest.approx(target, abs=1e-3)
    assert (cells * p).sum() == pytest.approx(0.3 * cells.sum(), rel=1e-3) and p.max() <= 1


def test_rare_values_lower_the_share_and_not_the_targets():
    cells = np.random.default_rng(5).integers(50, 500, (5, 4, 3)).astype(float)
    cells[0] *= 0.1
    cells[:, 1] *= 0.2
    targets = [np.full(5, 1 / 5), np.full(4, 1 / 4), np.full(3, 1 / 3)]
    p = mixing.rake_most(cells, targets, 0.5)
    for axis, target in enumerate(targets):
        kept = (cells * p).sum(axis=tuple(a for a in range(3) if a != axis))
        assert kept / kept.sum() == pytest.approx(target, rel=2e-3)
    most = 5 * cells[0].sum() / cells.sum()  # all of the rarest value
    assert p.max() <= 1 and 0.9 * most < (cells * p).sum() / cells.sum() <= most * 1.001
    with pytest.warns(UserWarning, match="No sample meets all targets"):
        mixing.rake_most(np.diag([5.0, 5.0]), [np.array([0.5, 0.5]), np.array([0.9, 0.1])], 0.5)


def test_softer_targets_keep_the_share():
    cells = np.random.default_rng(5).integers(50, 500, (5, 4, 3)).astype(float)
    cells[0] *= 0.02
    targets = [np.full(5, 1 / 5), np.full(4, 1 / 4), np.full(3, 1 / 3)]
    soft = mixing.soften(cells, targets, 0.5)
    p = mixing.rake_most(cells, soft, 0.5)
    assert (cells * p).sum() == pytest.approx(0.5 * cells.sum(), rel=1e-3)
    present = cells[0].sum() / cells.sum()
    assert present < (cells * p)[0].sum() / (cells * p).sum() < 1 / 5, "between its present share and the target"
    easy = [np.full(n, 1 / n) for n in cells.shape]
    assert all(a == pytest.approx(b) for a, b in zip(mixing.soften(np.ones(cells.shape), easy, 0.5), easy, strict=True))


def test_quality_without_labels_rejects_nothing(spark):
    docs = spark.createDataFrame([(1, "some text"), (2, None)], "doc_id bigint, text string")
    net = quality.fit(docs, spark.createDataFrame([], "doc_id bigint, quality int"))
    assert all(r.quality_score >= quality.GOOD for r in quality.score(docs, net).collect())


def test_mix_of_skewed_rows_reaches_its_targets(spark):
    rng = random.Random(6)
    rows = [(i, " ".join(rng.choices(WORDS, k=20)), "es" if rng.random() < 0.06 else "en", "rare" if rng.random() < 0.1 else "web") for i in range(20_000)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string")
    topics = {str(i): 1 for i in range(mixing.TOPICS)}
    found = mixing.mix(docs, {"lang": {"en": 1, "es": 1}, "source": {"web": 1, "rare": 1}, "topic": topics}).toPandas()
    found["expected"] = found.n_words * found.probability
    for column, values in (("lang", 2), ("source", 2), ("topic", mixing.TOPICS)):
        reached = found.groupby(column).expected.sum() / found.expected.sum()
        assert reached.to_numpy() == pytest.approx(np.full(values, 1 / values), rel=5e-3)
        drawn = found[found.kept].groupby(column).n_words.sum() / found[found.kept].n_words.sum()
        assert drawn.to_numpy() == pytest.approx(np.full(values, 1 / values), rel=0.25)


def test_mix_keeps_columns_and_counts_unlisted_values(spark):
    rng = random.Random(3)
    rows = [(i, " ".join(rng.choices(WORDS, k=20)), "en" if i % 4 else None, f"s{i % 3}", 7) for i in range(3000)] + [(None, None, None, None, None), (5000, "", "en", "s0", 1)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, topic int")
    targets = {"lang": {"en": 1}, "source": {"s0": 2, "s1": 1, "missing": 5}}
    found = mixing.mix(docs, targets, share=0.4).checkpoint()
    assert found.count() == len(rows)
    words = {r.source: r.n for r in found.where("kept").groupBy("source").agg(F.sum("n_words").alias("n")).collect()}
    assert words["s0"] / words["s1"] == pytest.approx(2, rel=0.15)
    assert words["s2"] / sum(n or 0 for n in words.values()) == pytest.approx(1 / 3, abs=0.05)
    kept = mixing.sample_mix(docs, targets, share=0.4)
    assert kept.columns == docs.columns and kept.count() == found.where("kept").count()
    assert mixing.mix(docs.limit(0), targets).count() == 0


ARTICLE = """<!DOCTYPE html><html><head><title>T {n}</title><style>p{{}}</style><script>var a="</p>{n}";</script></head><body>
<nav><ul><li><a href="/a">Menu {n}</a></li></ul></nav><div class="ad">Buy {n}</div><div>All rights of this site</div>
<div><h2>Title &amp; {n}</h2><p>First   paragraph <b>no {n}<br>goes on<p>Second &lt;{n}&gt;</p><p>Please rate this page now</p></div>
<section id="comments"><p>Reader {n}</p></section><footer>&copy; {n}</footer></body></html>"""


def test_wrappers_separate_template_from_content(spark):
    rows = [(n, f"https://Site.example.org/{n}", ARTICLE.format(n=n), "h") for n in range(40)]
    rows += [(100, "https://other.example.org/", ARTICLE.format(n=7), "h"), (101, None, None, None), (102, "x", "", ""), (103, "x", "plain <b>text", "")]
    table = spark.createDataFrame(rows, "page_id bigint, url string, html string, host string").repartition(4)
    found = {r.page_id: r.text for r in pages.extract(table).collect()}
    for n in range(40):
        assert found[n] == f"Title & {n}\nFirst paragraph no {n} goes on\nSecond <{n}>"
    assert "Please rate this page now" in found[100] and "Reader" not in found[100]  # a single page shows no template
    assert (found[101], found[102], found[103]) == ("", "", "plain text")
    assert pages.extract(table.limit(0)).count() == 0


def test_copies_of_a_page_keep_their_text(spark):
    table = spark.createDataFrame([(n, "http://a.example/", ARTICLE.format(n=1)) for n in range(30)], "page_id bigint, url string, html string")
    assert {r.text.split("\n")[0] for r in pages.extract(table).select("text").collect()} == {"All rights of this site"}


def _text_of(html: str) -> str:
    return pages.main_text(html, None)


def test_an_article_counts_whatever_is_named_around_it():
    article = "<article><h1>Title</h1><p>Text</p></article>"
    for around in ("content with-sidebar", "post no-comments", "social", "header-menu", "widget"):
        assert _text_of(f'<p>Stray</p><div class="{around}">{article}</div><footer>x</footer>') == "Title\nText", around
    assert _text_of('<div class="content with-sidebar"><p>Text</p></div><div class="sidebar">x</div>') == "Text"
    assert _text_of('<article><div class="entry-header"><h1>Title</h1></div><p>Text</p><aside>x</aside></article>') == "Title\nText"
    comments = '<section id="comments"><article class="comment"><p>A reader</p></article></section>'
    assert _text_of(article + comments) == _text_of(f"<article><h1>Title</h1><p>Text</p>{comments}</article>") == "Title\nText"


def test_headings_that_pages_share_stay(spark):
    body = "<h1>Cake {n}</h1><h2>Ingredients</h2><p>{n} eggs</p><h2>Method</h2><p>Bake {n} minutes</p>"
    rows = [(n, f"http://{n % 2}.example/", "<div>Welcome</div>" + (f"<article>{body}</article>" if n % 2 else f"<div>{body}</div>").format(n=n) + "<div>Bye</div>") for n in range(40)]
    table = spark.createDataFrame(rows, "page_id bigint, url string, html string")
    for r in pages.extract(table).collect():
        assert r.text == f"Cake {r.page_id}\nIngredients\n{r.page_id} eggs\nMethod\nBake {r.page_id} minutes"


def test_thousands_of_open_tags(spark):
    rows = [(n, "http://a.example/", "<div>" * 5000 + f"deep {n}" + "<font><p>" * 3000 + f"end {n}") for n in range(4)]
    table = spark.createDataFrame(rows, "page_id bigint, url string, html string")
    assert {r.page_id: r.text for r in pages.extract(table).collect()} == {n: f"deep {n}\nend {n}" for n in range(4)}


def test_tree_matching_pairs_the_largest_common_tree():
    one, two = (pages.parse(h).root for h in ("<div><h1>a</h1><p>b</p><ul><li>c</li></ul></div>", "<div><p>b</p><table></table><ul><li>d</li></ul></div>"))
    assert pages.match(one, two, {}) == 5
    pairs = pages.aligned(one.kids[0], two.kids[0], {})
    assert [(a and a.name, b and b.name) for a, b in pairs] == [("h1", None), ("p", "p"), (None, "table"), ("ul", "ul")]


def test_forest_removes_false_positives(spark):
    """All values below are invented for this test."""
    findings = spark.range(300).select(
        F.sha1(F.col("id").cast("string")).alias("value"), F.when(F.col("id") % 2 == 0, 'token = "').otherwise("commit ").alias("before"),
        F.lit("").alias("after"), F.lit("app").alias("path"), (1 - F.col("id") % 2).alias("label"))
    real, harmless = "0f" * 20, "1e" * 20
    docs = spark.createDataFrame(
        [(1, f'set token = "{real}" now', "app"), (2, f"see commit {harmless} there", None), (3, None, None), (4, "short words", "")],
        "doc_id bigint, text string, source string")
    found = {r.doc_id: r for r in secrets.scan_secrets(docs, findings).collect()}
    assert {i: (r.value, r.is_secret) for i, r in found.items()} == {1: (real, True), 2: (harmless, False)}
    assert (found[1].word, found[2].word) == (3, 2)


def test_secret_candidates_of_one_word_are_kept_apart(spark):
    first, second = "0123456789abcdefXY", "Zm9vYmFyYmF6cXV4Zm9v=="  # made up for the test
    rows = [(1, f'open {{"api_token":"{first}","client_secret_value":"{second}"}} end', "x"), (1, "", "y"), (2, f"key={first}", None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, words string").withColumn("source", F.lit("app"))
    found = [(r.doc_id, r.word, r.part, r.value, r.before, r.after) for r in secrets.candidates(docs).orderBy("doc_id", "part").collect()]
    assert found == [
        (1, 1, 0, first, 'open {"api_token":"', '","'),
        (1, 1, 1, "client_secret_value", first + '","', '":"'),
        (1, 1, 2, second, 'client_secret_value":"', '"}'),
        (2, 0, 0, first, " key=", ""),
    ]
    assert secrets.candidates(docs.limit(0)).count() == 0


def test_secret_candidates_of_any_length(spark):
    """All values below are invented for this test."""
    texts = {
        'set password="Tr0ub4dor&3x!pQ9z" now': ["Tr0ub4dor&3x!pQ9z"], "db at postgres://app:s3cr3tPw@db today": ["s3cr3tPw"], "my pwd: correct9Horse.": ["correct9Horse"],
        'token = "a1b2"': ["a1b2"], "token =a1b2, next": ["a1b2"], "a secret : x9": ["x9"], '{"api_key": "k-1", "auth": "z"}': ["k-1", "z"], "password:": [], "token": [],
        "secret http://a.example/b": [], "at 12:30 = noon": [], None: [], "": [], "x" * 100_000: ["x" * 100_000], "pwd=" + "!" * 50_000: ["!" * 50_000],
    }
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").withColumn("source", F.lit(None).cast("string"))
    found = {i: [] for i in range(len(texts))}
    for r in secrets.candidates(docs).orderBy("doc_id", "word", "part").collect():
        found[r.doc_id].append(r.value)
    assert found == dict(enumerate(texts.values()))


def test_secrets_found_in_lines_never_seen(spark):
    """Precision and recall over new made-up lines, long and short credentials apart."""
    lines = findings.example_lines(2000, seed=77)
    docs = spark.createDataFrame([x[:3] for x in lines], "doc_id bigint, text string, source string")
    marked = {(r.doc_id, r.value) for r in secrets.scan_secrets(docs, findings.labelled_findings(spark)).where("is_secret").collect()}
    planted = {(i, secret) for i, _, _, secret in lines if secret}
    short = {x for x in planted if len(x[1]) < 16}
    right = len(marked & planted)
    assert right / len(marked) > 0.9 and right / len(planted) > 0.9 and len(marked & short) / len(short) > 0.85
