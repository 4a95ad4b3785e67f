"""Rules that tell good documents: counts of a text's words and lines, and how its n-grams are spread.

The n-grams of a text are compared under two multinomials over hashed buckets: that of
trusted documents and that of the whole corpus. The mean log-likelihood ratio of an n-gram
says which of the two a document resembles, whatever its length.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chainlens.llm.text import replacing

#: Single words, and words with the one after them, fall into one of 2**16 buckets by the top bits of their hash.
BUCKET_BITS = 16
#: N-grams added to each bucket, and the step in nats to which its ratio is rounded.
PRIOR = 30
UNIT = 1e-4
#: Mean log-likelihood ratio of an n-gram, in nats, from which a document is kept.
LEAST_RATIO = -0.06
#: Words that a document must have, and percentage of them that may stand in repeated windows of three.
LEAST_WORDS = 50
MOST_REPEATED = 50

_SPACES = r"[\x20\x09-\x0D]"
_ALL = 1 << 30


def words_of(text: Column) -> Column:
    """The words of a text in order; none for null."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), f"{_SPACES}+"), "")


def _bucket(hash_: Column) -> Column:
    return F.shiftrightunsigned(hash_, 64 - BUCKET_BITS).cast("int")


def bucket_counts(docs: DataFrame, trusted: Column, text: str = "text") -> DataFrame:
    """``(bucket, n, n_trusted)``: n-grams of all texts, and of those marked as trusted, in each bucket.

    Counts are summed before the shuffle, so that only one row for each bucket and task moves.
    """
    words = docs.select(words_of(F.col(text)).alias("words"), F.coalesce(trusted, F.lit(False)).cast("long").alias("trusted"))
    pairs = words.select("trusted", F.explode(F.arrays_zip(F.col("words").alias("a"), F.slice("words", 2, _ALL).alias("b"))).alias("p"))
    hashed = pairs.select("trusted", F.xxhash64("p.a").alias("a"), F.when(F.col("p.b").isNotNull(), F.xxhash64("p.b")).alias("b"))
    grams = hashed.select("trusted", F.explode(F.array("a", F.xxhash64("a", "b"))).alias("gram"))
    return grams.groupBy(_bucket(F.col("gram")).alias("bucket")).agg(F.count(F.lit(1)).alias("n"), F.sum("trusted").alias("n_trusted"))


def log_ratios(docs: DataFrame, trusted: Column, text: str = "text") -> list[int]:
    """For each bucket, in ``UNIT`` nats, the logarithm of its share in trusted texts over its share in all.

    ``PRIOR`` n-grams spread like the corpus are added to what is seen and expected in each bucket, so
    a rare one tells little. Only the counts of the buckets reach the driver.
    """
    counts = {r["bucket"]: (r["n"], r["n_trusted"]) for r in bucket_counts(docs, trusted, text).collect()}
    share = sum(t for _, t in counts.values()) / max(1, sum(n for n, _ in counts.values()))
    every = (counts.get(b, (0, 0)) for b in range(1 << BUCKET_BITS))
    return [round(math.log((t + PRIOR) / (n * share + PRIOR)) / UNIT) for n, t in every]


def judge(docs: DataFrame, ratios: list[int], text: str = "text", least: float = LEAST_RATIO) -> DataFrame:
    """Add word and line counts, ``ratio``, ``base_failed`` and ``kept`` to every document.

    ``word_chars`` are the code points in words, ``n_symbols`` the characters ``#*$%&|<>``, ``n_dup_lines``
    the lines with a word that equal an earlier line, and ``n_repeat_words`` the words in windows
    of three that stand in the text twice or more. ``ratio`` is the mean log-likelihood ratio of the
    text's n-grams, 0 for a text without words.

    A document is kept if its ratio reaches ``least`` and the base rules hold: at least ``LEAST_WORDS``
    words, no more than ``MOST_REPEATED`` percent of them in repeated windows. Ratios are sums
    of whole numbers, so a text gets the same verdict in every run. Null texts count
    as empty; columns of the names added are replaced. An empty table gives an empty one.
    """
    added = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "ratio", "base_failed", "kept")
    kept = replacing(docs, *added).columns
    whole, table = F.coalesce(F.col(text), F.lit("")), F.split(F.lit(",".join(map(str, ratios))), ",").cast("array<int>")
    lines = F.filter(F.split(whole, "\n"), lambda x: F.btrim(x, F.lit(" \t\n\x0b\f\r")) != "")
    rows = docs.select(
        F.struct(*[docs[f"`{c}`"] for c in kept]).alias("row"), F.transform(words_of(whole), lambda w: F.xxhash64(w)).alias("words"), lines.alias("lines"),
        (F.length(whole) - F.regexp_count(whole, F.lit(_SPACES))).cast("long").alias("word_chars"), F.regexp_count(whole, F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
    )
    names = ["row", "n", "word_chars", "n_symbols", "n_dup_lines"]
    dup_lines = (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines")
    rows = rows.select(*names[:1], F.size("words").cast("long").alias("n"), *names[2:4], dup_lines, "words", F.transform("words", lambda w, i: F.xxhash64(w, F.get("words", i + 1))).alias("pairs"))

    # Windows are sorted by their hash, whose remainder by n gives way to their place: equal ones become neighbours.
    def window(i: Column) -> Column:
        return F.xxhash64(F.get("pairs", i), F.get("words", i + 2))

    def place(x: Column) -> Column:
        return F.pmod(x, F.col("n")).cast("int")

    def marked(pair: Column, i: Column) -> Column:
        h = F.shiftrightunsigned(F.xxhash64(pair, F.get("words", i + 2)), 2)
        return h - F.pmod(h, F.col("n")) + i

    def equal(x: Column, y: Column) -> Column:
        return (x - F.pmod(x, F.col("n")) == y - F.pmod(y, F.col("n"))) & (window(place(x)) == window(place(y)))

    rated = [F.aggregate(grams, F.lit(0).cast("long"), lambda s, g: s + F.get(table, _bucket(g))) for grams in ("words", "pairs")]
    windows = F.sort_array(F.slice(F.transform("pairs", marked), 1, F.greatest(F.size("pairs") - 2, F.lit(0))))
    rows = rows.select(*names, "words", "pairs", (rated[0] + rated[1]).alias("sum"), windows.alias("windows"))
    again = F.filter("windows", lambda x, i: equal(x, F.get("windows", i - 1)) | equal(x, F.get("windows", i + 1)))
    rows = rows.select(*names, "sum", F.sort_array(F.transform(again, place)).alias("again"))
    steps = F.zip_with("again", F.slice("again", 2, _ALL), lambda a, b: F.least(F.coalesce(b - a, F.lit(3)), F.lit(3)))
    repeated = F.aggregate(steps, F.lit(0), lambda n, x: n + x).cast("long").alias("n_repeat_words")
    ratio = F.coalesce(F.col("sum") * UNIT / F.nullif(2 * F.col("n"), F.lit(0)), F.lit(0.0)).alias("ratio")
    # As rows of a generator, so that a later filter on a count or verdict uses its value and doesn't repeat the expressions above.
    measured = F.struct(F.col("n").alias("n_words"), *names[2:], repeated, ratio)
    counted = rows.select("row", F.explode(F.array(measured)).alias("m")).select("row", "m.*")
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    return counted.select("row.*", *added[:6], failed.alias("base_failed"), (~failed & (F.col("ratio") >= least)).alias("kept"))
