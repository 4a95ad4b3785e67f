"""Quality rules on small texts made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter

from pyspark.sql import functions as F

from chainlens.llm import rules

WORD = re.compile(r"[^\x20\x09-\x0D]+")
ODD = [None, "", " \t\n", "é  è\x0bé", "# a\n# a\n\n\n#  a", "a b c a b c", "a a a a", "x y z " * 20_000, "w" * 300_000, "one\r\ntwo\r\none\r\n"]


def prose(seed, n=80):
    rng = random.Random(seed)
    return " ".join(rng.choice("the of and river stone walks under bright old tree with many small birds".split()) + rng.choice(["", "s", "ly"]) for _ in range(n))


def counted(text):
    text = text or ""
    words, lines = WORD.findall(text), [x for x in text.split("\n") if WORD.search(x)]
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    seen = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if seen[w] > 1 for k in range(3)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)


def test_counts_equal_a_plain_count(spark):
    texts = ODD + [prose(i, 5 * i) for i in range(60)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("kept", F.lit("clash"))
    got = rules.judge(docs, [0] * 65536).collect()
    assert len(got) == len(texts) and got[0].asDict().keys() == {"doc_id", "text", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "ratio", "base_failed", "kept"}
    for r in got:
        n = counted(texts[r["doc_id"]])
        assert (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"]) == n
        assert r["base_failed"] == (n[0] < 50 or 100 * n[4] > 50 * n[0]) and r["kept"] == (not r["base_failed"])


def test_texts_unlike_the_trusted_ones_go(spark):
    rows = [(i, prose(i) if i % 3 else " | ".join(prose(i).upper().split()), i % 3 > 0) for i in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, good boolean")
    ratios = rules.log_ratios(docs, F.col("good") & (F.col("doc_id") < 300))
    unseen = rules.judge(docs.where("doc_id >= 300"), ratios).where("not base_failed").collect()
    assert unseen and all(r["kept"] == r["good"] for r in unseen)
    again = rules.judge(docs.where("doc_id >= 300").repartition(5), ratios).select("doc_id", "ratio")
    assert {(r["doc_id"], r["ratio"]) for r in unseen} <= {tuple(r) for r in again.collect()}


def test_without_trusted_texts_or_rows(spark):
    docs = spark.createDataFrame([(1, prose(1))], "doc_id long, text string")
    assert set(rules.log_ratios(docs, F.lit(None))) == {0}
    assert rules.judge(docs.limit(0), rules.log_ratios(docs.limit(0), F.lit(True))).count() == 0
