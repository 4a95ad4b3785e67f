"""Quality, extraction, language model, site lines and benchmark passages on small rows made up for the tests."""

from __future__ import annotations

import collections
import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from chainlens.llm import boilerplate, decontamination, extraction, language_model, quality
from chainlens.llm.text import hash_words

ODD = [None, "", " \t\n", "é", "A" * 300_000, "same words " * 30_000]


def prose(seed, n=60):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("aeiourstln", k=rng.randint(2, 7))) for _ in range(n))


def test_word_hashes():
    texts = [b"a bb  a\n", b"", b"\x0bbb", "é a".encode(), b"x" * 3_000_000 + b" a"]
    h, n = hash_words(texts)
    assert n.tolist() == [3, 0, 1, 2, 2]
    assert h[0] == h[2] == h[5] == h[7] and h[1] == h[3] and len(set(h.tolist())) == 4


def test_quality_tells_unseen_junk(spark):
    rows = [(i, prose(i) if i % 2 else " | ".join(prose(i).upper().split()), i % 2, 300, "clash") for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int, n_chars long, score string")
    model = quality.train(docs, docs.where("doc_id < 200").select("doc_id", "quality"))
    got = docs.where("doc_id >= 200").select("quality", quality.quality(model, F.col("text"), F.col("n_chars")).alias("s")).collect()
    assert all((r["s"] >= quality.GOOD) == bool(r["quality"]) for r in got)
    odd = spark.createDataFrame([(t,) for t in ODD], "text string").select(quality.quality(model, F.col("text"), F.lit(None)).alias("s")).collect()
    assert all(0 <= r["s"] <= 1 for r in odd)
    unlabelled = quality.train(docs, docs.limit(0))
    assert unlabelled.score(quality.features([b"a b"], np.zeros(1)))[0] == pytest.approx(0.5, abs=0.05)


def test_interactions_equal_the_sum_over_pairs():
    f = quality.features([b"a b b c", b""], np.array([3.0, np.nan]))
    m = quality.fit(f, np.array([1.0, 0.0]), steps=3)
    doc, feature, x = m.expand(f)
    for d, got in enumerate(m.raw(doc, feature, x, 2)[0]):
        own = [(m.vector[k] * v, m.weight[k] * v) for k, v in zip(feature[doc == d], x[doc == d])]
        pairs = sum(float(a[0] @ b[0]) for i, a in enumerate(own) for b in own[:i])
        assert got == pytest.approx(m.bias + sum(w for _, w in own) + pairs)


PAGE = """<html><head><title>T</title><style>p{}</style><script>var a="</p>";</script></head><body class="with-sidebar">
<header><h2>Site name</h2></header><ul class="menu"><li><a href="/">Home</a></li></ul><div class="cookie-notice">We use many cookies on this site, as you know.</div>
<article><h1>Head &amp; line</h1><p>First <b>bo</b>ld\n text&nbsp;here.<br>Short.<div class="ad-box">Buy these things now and be happy for ever.</div><p>Last &lt;b&gt; one.</p></article>
<aside>Read this too, it is about the same subject.</aside><form>Name <input name="a>b"> <button>Go</button></form><section id="comments"><p>I do not agree with a single word of this text at all.</p></section>
<!-- <p>gone</p> --><footer>&copy; Us</footer></body></html>"""


def test_extraction(spark):
    plain = "<div>" + "<p>" + prose(1, 40) + "</p><p>" + prose(2, 50) + "</p></div><div><a href='/a'>one two</a></div><div><a>three</a></div>"
    rows = [PAGE, plain, None, "", "no markup but quite a few words, which stand alone in this page and make more than a score of them", "<p", "<" * 50_000]
    df = spark.createDataFrame(list(enumerate(rows)), "n int, html string")
    got = {r["n"]: r["text"] for r in df.select("n", extraction.extract(F.col("html")).alias("text")).collect()}
    assert got[0] == "Head & line First bold text here. Short. Last <b> one."
    assert got[1] == prose(1, 40) + " " + prose(2, 50)
    assert got[2] == got[3] == "" and got[4] == rows[4]


@pytest.mark.parametrize("inside", [
    "<svg/>", "<svg width='1' />", "<p><button>Go<p>", "<p class='advert'>Buy now</p>", "<span class='ad'>Buy <span>now</span></span>", "<p class=ad>Buy<p>",
    "<script src='a.js'/>", "<select><option>One<option>Two</select>", "<button><div>Share</div></button>", "<script>w('<script>'); x</script>", "<div data-role='menu'></div>", "<ul><li class='share'>Send<li class='ad'>Buy</ul>",
])
def test_odd_markup_takes_no_more_than_itself(inside):
    tree = extraction.labelled_tree()
    page = f"<body><nav>Home</nav><article data-role='menu' title='x class=menu'><h1 class='header'>Head line</h1><p>First words.</p>{inside}<p>Last <em class='tags'>words</em>.</p><ul><li>one<li>two</ul></article><footer>Us</footer>"
    assert extraction.main_text(page, tree) == "Head line First words. Last words. one two"


def test_many_unended_elements_take_linear_time():
    assert extraction.main_text("<article>" + "<button>x<script>y<p>word" * 20_000, extraction.labelled_tree()).split() == ["word"] * 20_000


def test_unigram_scores_and_normalised_model(spark):
    texts = [prose(i, 30) for i in range(40)] + ODD
    docs = spark.createDataFrame(list(enumerate(texts)) + [(None, "a b"), (3, texts[3])], "doc_id long, text string")
    read = docs.where("doc_id % 3 = 0").select("text")
    counts = language_model.count_tokens(read).checkpoint()
    lex = language_model.lexicon(counts)
    model = language_model.train(read, lex)
    chances = 10.0 ** model.log10(np.array([[0, 1], [language_model.CLASSES, language_model.CLASSES]]))
    assert chances.sum(axis=1) == pytest.approx([1, 1], abs=1e-4)

    def words(t):
        return (t or "").encode().lower().split() + [b"end"]

    seen = collections.Counter(w for r in read.collect() for w in words(r["text"]))
    whole, distinct = sum(seen.values()), len(seen)
    for limit in (lex, language_model.lexicon(counts.where("n > 3"))):  # the second leaves rare words to the join
        limit.tokens, limit.distinct = lex.tokens, lex.distinct
        got = language_model.score(docs, counts, limit, model).collect()
        assert len(got) == len(texts) + 2
        for r in got:
            own = words("a b" if r["id"] is None else texts[r["id"]])
            assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(own), sum(w in seen for w in own), whole)
            assert r["base_score"] == pytest.approx(sum(np.log10((seen[w] + 1) / (whole + distinct + 1)) for w in own))
            assert r["score"] < 0
    assert language_model.score(docs.limit(0), counts, lex, model).count() == 0


def test_language_model_learns_from_every_place(spark):
    text = " ".join(["x", *["a", "b"] * 7, "c"] * 100).removesuffix(" c")
    read = spark.createDataFrame([(text,)] * 4, "text string")
    lex = language_model.lexicon(language_model.count_tokens(read))
    a, b = lex.klass[lex.find(hash_words([b"a b"])[0])[0]]
    assert 10 ** language_model.train(read, lex).log10(np.array([[b, a]]))[0, b] > 0.8


def test_site_lines(spark):
    rows = [(f"http://A.example/{i}", f"<p>Menu</p><p>text {i}</p><p>Menu</p>", "x") for i in range(20)] + [("http://b.example", "<p>Menu</p>", "y"), ("http://c.example/1", "Top<p>one", ""), ("http://c.example/2", "Top<p>two", ""), (None, None, None), ("bad", "", "")]
    pages = spark.createDataFrame(rows, "url string, html string, text string")
    got = boilerplate.drop_site_lines(pages, boilerplate.host_of(F.col("url")), boilerplate.html_lines(F.col("html")))
    found = {r["url"]: (r["text"], r["n_lines"], r["n_dropped"]) for r in got.collect()}
    assert found["http://A.example/7"] == ("text 7", 3, 2)
    assert found["http://c.example/1"] == ("one", 2, 1) and found["http://c.example/2"] == ("two", 2, 1)
    assert found["http://b.example"] == ("Menu", 1, 0) and found[None] == found["bad"] == ("", 0, 0)
    assert boilerplate.drop_site_lines(pages.limit(0), F.col("url"), F.col("html")).count() == 0


def test_benchmark_passages(spark):
    item = prose(99, 30).split()
    changed = [w if i % 9 != 4 else "zz" for i, w in enumerate(item)]
    half = item[:15]
    docs = [[*prose(1).split(), *item, "end"], [*changed, *prose(2).split()], [*prose(3).split(), *half, *prose(4).split()], [w.upper() + "!" for w in item], item[:12] + item[13:], prose(5).split()]
    rows = [(i, " ".join(d), i) for i, d in enumerate(docs)] + [(10 + i, t, 0) for i, t in enumerate(ODD)]
    df = spark.createDataFrame(rows, "doc_id long, text string, item_id long")
    benchmark = spark.createDataFrame([(1, " ".join(item)), (2, "too short"), (3, None), (None, "x"), (4, "")], "item_id long, text string")
    got = decontamination.contaminated(df, benchmark).collect()
    assert {(r["id"], r["item_id"], r["first_word"]) for r in got} == {(0, 1, 60), (1, 1, 0), (3, 1, 0), (4, 1, 0)}
    kept = decontamination.drop_contaminated(df, benchmark)
    assert kept.columns == df.columns and {r["doc_id"] for r in kept.collect()} == {2, 5, *range(10, 16)}
    assert decontamination.drop_contaminated(df, benchmark.limit(0)).count() == len(rows)
    assert decontamination.contaminated(df.limit(0), benchmark).count() == 0


def test_items_with_a_replaced_word_are_found():
    for n in range(1, 21):
        item = prose(n, n).split()
        index = decontamination.index_passages(pd.DataFrame({"item": [n], "text": [" ".join(item)]}))
        for i in range(n + 1):
            changed = [w if k != i else "zz" for k, w in enumerate(item)]
            around = ["before"] * 3 + changed + ["after"] * 3 if n > decontamination.COMMON_WORDS else changed
            found = decontamination.find_passages(index, *hash_words([" ".join(around).encode()]))
            same = n - (i < n)
            assert [f[:2] for f in found] == ([(0, n)] if same >= 0.8 * n else []), (n, i)


def test_repetitive_items_take_few_places():
    item = " ".join(["a", "b"] * 200)
    index = decontamination.index_passages(pd.DataFrame({"item": [1], "text": [item]}))
    assert all(len(h) <= 4 for h, _, _ in index.seeds)
    assert decontamination.find_passages(index, *hash_words([("c " * 50 + item).encode()]))[0][:2] == (0, 1)
