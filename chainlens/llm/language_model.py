"""Log-probabilities of texts under a log-bilinear neural model and a unigram model."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chainlens.llm.text import as_bytes, chunks, hash_words_and_endings
from chainlens.session import ship_package

#: Words that the neural model knows by themselves; all others share classes by their ending.
OWN_WORDS = 383
ENDINGS = 128
#: Classes: one for each word known, one for each ending, and the end of a text.
CLASSES = OWN_WORDS + ENDINGS + 1
END = CLASSES - 1
CONTEXT = 2
WIDTH = 32
#: Places that one task learns from; the tasks' models are averaged.
PLACES = 2_000_000
#: Words whose counts go to every executor at most. Counts of the others are joined.
MOST_FREQUENT = 400_000
END_HASH = np.uint64(0)


@dataclass
class Lexicon:
    """Frequent words by ascending hash with count and class, and what rare words share."""

    word: np.ndarray
    count: np.ndarray
    klass: np.ndarray
    tokens: int
    distinct: int
    class_tokens: np.ndarray
    class_distinct: np.ndarray

    def find(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each hash its row, and whether it is there."""
        if not len(self.word):
            return np.zeros(len(words), np.int64), np.zeros(len(words), bool)
        at = np.minimum(np.searchsorted(self.word, words), len(self.word) - 1)
        return at, self.word[at] == words


def tokens(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash and ending class of every token and the tokens of each text; each text ends with one end token."""
    words, n, endings = hash_words_and_endings(texts)
    after = np.cumsum(n)
    return np.insert(words, after, END_HASH), np.insert(OWN_WORDS + endings * 40503 % 65536 * ENDINGS // 65536, after, END), n + 1


def count_tokens(texts: DataFrame) -> DataFrame:
    """``(word, klass, n)``: how often each token stands in all of ``texts(text)``, by its hash."""
    ship_package(texts.sparkSession)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            part = as_bytes(b["text"], lower=True)
            found = [tokens(part[i:j])[:2] for i, j in chunks(part)]
            if found:
                word, first, n = np.unique(np.concatenate([w for w, _ in found]), return_index=True, return_counts=True)
                yield pd.DataFrame({"word": word.view(np.int64), "klass": np.concatenate([k for _, k in found])[first], "n": n})

    seen = texts.mapInPandas(count, "word long, klass int, n long")
    return seen.groupBy("word").agg(F.first("klass").alias("klass"), F.sum("n").alias("n"))


def lexicon(counts: DataFrame) -> Lexicon:
    """The frequent part of a table of counts, and totals over all of it.

    Words with at least some count are frequent; that count is the lowest power of 1.1 that
    leaves no more than ``MOST_FREQUENT`` words, so only these reach the driver.
    """
    level = F.floor(F.log(F.col("n").cast("double")) / float(np.log(1.1)))
    total, least = 0, 1
    for r in counts.groupBy(level.alias("level")).count().orderBy(F.desc("level")).collect():
        total += r["count"]
        if total > MOST_FREQUENT:
            least = int(np.ceil(1.1 ** (r["level"] + 1)))
            break
    top = counts.where((F.col("n") >= least)).toPandas().sort_values(["n", "word"], ascending=[False, True])
    klass = top["klass"].to_numpy(np.int64)
    own = np.flatnonzero(klass != END)[:OWN_WORDS]
    rows = {r["klass"]: r for r in counts.groupBy("klass").agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("words")).collect()}
    class_tokens, class_distinct = (np.array([float(rows[k][what]) if k in rows else 0.0 for k in range(CLASSES)]) for what in ("n", "words"))
    all_tokens, distinct = int(class_tokens.sum()), int(class_distinct.sum())
    n = top["n"].to_numpy(np.int64)
    np.subtract.at(class_tokens, klass[own], n[own])
    np.subtract.at(class_distinct, klass[own], 1)
    klass[own] = np.arange(len(own))
    class_tokens[: len(own)], class_distinct[: len(own)] = n[own], 1
    word = top["word"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(word)
    return Lexicon(word[order], n[order], klass[order], all_tokens, distinct, class_tokens, class_distinct)


@dataclass
class LogBilinear:
    """The next class has the score ``bias + target . sum(weight[i] * context[class i before])``."""

    context: np.ndarray
    weight: np.ndarray
    target: np.ndarray
    bias: np.ndarray

    def log10(self, before: np.ndarray) -> np.ndarray:
        """Normalised log-probabilities of all classes after each row of ``before``."""
        q = (self.context[before] * self.weight).sum(axis=1, dtype=np.float32)
        s = q @ self.target.T + self.bias
        s -= s.max(axis=1, keepdims=True)
        return (s - np.log(np.exp(s).sum(axis=1, keepdims=True))) / np.float32(np.log(10))


def untrained(class_tokens: np.ndarray) -> LogBilinear:
    """A model that gives every class its share of the training tokens, whatever stands before."""
    rng = np.random.default_rng(9)
    share = (class_tokens + 1) / (class_tokens + 1).sum()
    small = [rng.normal(0, 0.1, (n, WIDTH)).astype(np.float32) for n in (CLASSES + 1, CLASSES)]
    return LogBilinear(small[0], np.ones((CONTEXT, WIDTH), np.float32), small[1], np.log(share).astype(np.float32))


def _sigmoid(s: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(s, -30, 30)))


def _row_sums(at: np.ndarray, rows: np.ndarray, n: int) -> np.ndarray:
    """For each number from 0 to ``n`` - 1, the sum of the ``rows`` that ``at`` gives it."""
    width = rows.shape[1]
    flat = (at[:, None] * width + np.arange(width)).ravel()
    return np.bincount(flat, rows.ravel(), n * width).reshape(n, width).astype(np.float32)


def contrast(model: LogBilinear, share: np.ndarray, places: np.ndarray, noise: int = 64, batch: int = 1024, rate: float = 0.1, steps: int = 400) -> LogBilinear:
    """Train by noise-contrastive estimation on rows of ``places``: the classes before, then the class.

    The model learns to tell each true class from ``noise`` classes drawn by their share of the
    tokens, which one batch has in common, so that scores are matrix products. Few
    places are gone through again until ``steps`` steps are done.
    """
    rng = np.random.default_rng(4)
    m = LogBilinear(*(a.copy() for a in (model.context, model.weight, model.target, model.bias)))
    seen = [np.full_like(a, 1e-2) for a in (m.context, m.weight, m.target, m.bias)]
    log_noise = np.log(noise * share).astype(np.float32)

    def move(which: int, values: np.ndarray, grad: np.ndarray) -> None:
        seen[which] += grad**2
        values -= rate * grad / np.sqrt(seen[which])

    for _ in range(-(-steps * batch // max(len(places), 1)) if len(places) else 0):
        for rows in np.array_split(rng.permutation(len(places)), -(-len(places) // batch)):
            batch_places = places[rows].astype(np.int64)
            before, true = batch_places[:, :CONTEXT], batch_places[:, CONTEXT]
            drawn = rng.choice(CLASSES, noise, p=share)
            r = m.context[before]
            q = (r * m.weight).sum(axis=1)
            up = (_sigmoid((q * m.target[true]).sum(axis=1) + m.bias[true] - log_noise[true]) - 1) / len(rows)
            down = _sigmoid(q @ m.target[drawn].T + m.bias[drawn] - log_noise[drawn]) / len(rows)
            grad_q = up[:, None] * m.target[true] + down @ m.target[drawn]
            targets = np.concatenate((true, drawn))
            grad_t = _row_sums(targets, np.concatenate((up[:, None] * q, down.T @ q)), CLASSES)
            grad_b = np.bincount(targets, np.concatenate((up, down.sum(axis=0))), CLASSES).astype(np.float32)
            grad_c = _row_sums(before.ravel(), (grad_q[:, None, :] * m.weight).reshape(-1, WIDTH), CLASSES + 1)
            move(1, m.weight, (r * grad_q[:, None, :]).sum(axis=0))
            move(0, m.context, grad_c)
            move(2, m.target, grad_t)
            move(3, m.bias, grad_b)
    return m


def _classes(lex: Lexicon, words: np.ndarray, endings: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    at, known = lex.find(words)
    return np.where(known, lex.klass[at], endings) if len(lex.klass) else endings, at, known


def _windows(klass: np.ndarray, n: np.ndarray) -> np.ndarray:
    """The classes before each token of texts of ``n`` tokens; ``CLASSES`` stands before a text begins."""
    place = np.arange(len(klass)) - np.repeat(np.cumsum(n) - n, n)
    return np.column_stack([np.where(place >= i, np.roll(klass, i), CLASSES) for i in range(CONTEXT, 0, -1)])


def train(texts: DataFrame, lex: Lexicon) -> LogBilinear:
    """A model trained on every place of all ``texts(text)``.

    Whole texts are dealt out, as the classes of their tokens, to tasks of about ``PLACES`` places each. Every task trains from the same start,
    and the mean of their weights is the model, so its data and its tasks grow with the texts.
    """
    spark = texts.sparkSession
    start, share = untrained(lex.class_tokens), (lex.class_tokens + 1) / (lex.class_tokens + 1).sum()
    sent = spark.sparkContext.broadcast(lex)

    def take(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            part = as_bytes(b["text"], lower=True)
            for i, j in chunks(part):
                words, endings, _ = tokens(part[i:j])
                klass = _classes(sent.value, words, endings)[0].astype("<i2")
                yield pd.DataFrame({"classes": [klass.tobytes()], "n": [len(klass)]})

    taken = texts.mapInPandas(take, "classes binary, n long").checkpoint()
    tasks = max(1, round((taken.agg(F.sum("n")).first()[0] or 0) / PLACES))

    def learn(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        klass = np.frombuffer(b"".join(x for b in batches for x in b["classes"]), "<i2")
        if len(klass):
            n = np.diff(np.flatnonzero(klass == END), prepend=-1)
            m = contrast(start, share, np.column_stack((_windows(klass, n), klass)).astype("<i2"))
            weights = np.concatenate((m.context, m.weight, m.target, np.resize(m.bias, (CLASSES // WIDTH, WIDTH))))
            yield pd.DataFrame(weights, columns=columns).assign(row=np.arange(len(weights)))

    columns = [f"w{i}" for i in range(WIDTH)]
    trained = taken.repartition(tasks).mapInPandas(learn, ", ".join(f"{c} double" for c in columns) + ", row int")
    mean = trained.groupBy("row").agg(*[F.avg(c).alias(c) for c in columns]).toPandas().sort_values("row")[columns].to_numpy(np.float32)
    if not len(mean):
        return start
    context, weight, target, bias = np.split(mean, np.cumsum([CLASSES + 1, CONTEXT, CLASSES]))
    return LogBilinear(context, weight, target, bias.ravel())


def score(docs: DataFrame, counts: DataFrame, lex: Lexicon, model: LogBilinear, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``(id, n_tokens, n_known, train_tokens, base_score, score)`` for every document, in log10.

    ``base_score`` gives each token its count plus one over N + V + 1. ``score`` is the model's
    probability of the token's class after the classes before it, times the token's share
    of its class, again with one added to every count and one unseen word. Null counts as empty.
    Counts of frequent words are at hand in each task; only the other words are
    joined with their counts, each text's words together by a hash of its id and text.
    """
    spark = docs.sparkSession
    sent = spark.sparkContext.broadcast((lex, model))

    def rate(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        lex, model = sent.value
        base = np.log10(lex.tokens + lex.distinct + 1)
        shares = np.log10(lex.class_tokens + lex.class_distinct + 1)
        shares[: min(OWN_WORDS, len(lex.word))] = 0
        shares[END] = 0
        for b in batches:
            part, out = as_bytes(b["text"], lower=True), []
            for i, j in chunks(part):
                words, endings, n = tokens(part[i:j])
                klass, at, known = _classes(lex, words, endings)
                windows = _windows(klass, n)
                contexts, place = np.unique(windows @ (CLASSES + 1) ** np.arange(CONTEXT), return_inverse=True)
                before = np.stack([contexts // (CLASSES + 1) ** k % (CLASSES + 1) for k in range(CONTEXT)], axis=1)
                of = np.repeat(np.arange(j - i), n)
                neural = np.empty(len(words))
                order = np.argsort(place, kind="stable")
                edges = np.searchsorted(place[order], np.arange(0, len(contexts) + 4096, 4096))
                for k, (a, z) in enumerate(zip(edges, edges[1:])):
                    rows = order[a:z]
                    neural[rows] = model.log10(before[k * 4096 : (k + 1) * 4096])[place[rows] - k * 4096, klass[rows]]
                plus_one = np.where(known, np.log10(lex.count[at] + 1), 0) if len(lex.word) else np.zeros(len(words))
                own = (klass < OWN_WORDS) | (klass == END)
                rare = np.flatnonzero(~known)
                cut = np.searchsorted(of[rare], np.arange(1, j - i))
                out.append(pd.DataFrame({
                    "n_tokens": n, "n_known": np.bincount(of, known, j - i).astype(np.int64), "base": np.bincount(of, plus_one - base, j - i),
                    "neural": np.bincount(of, neural + np.where(own, 0, plus_one) - shares[klass], j - i), "rare": np.split(words[rare].view(np.int64), cut),
                }))
            if out:
                yield pd.concat([b[["id", "key"]].reset_index(drop=True), pd.concat(out, ignore_index=True)], axis=1)

    rows = docs.select(F.col(doc_id).alias("id"), F.xxhash64(doc_id, text).alias("key"), F.col(text).alias("text"))
    rated = rows.mapInPandas(rate, "id long, key long, n_tokens long, n_known long, base double, neural double, rare array<long>").checkpoint()
    rare = rated.select("key", F.explode("rare").alias("word")).join(counts.select("word", "n"), "word", "left")
    found = rare.groupBy(F.col("key").alias("k")).agg(F.avg(F.log10(F.coalesce("n", F.lit(0)) + 1.0)).alias("plus_one"), F.avg(F.col("n").isNotNull().cast("int")).alias("known"))
    joined = rated.join(found, F.col("key") == F.col("k"), "left")
    more = F.size("rare") * F.coalesce("plus_one", F.lit(0.0))
    return joined.select(
        "id", "n_tokens", (F.col("n_known") + F.round(F.size("rare") * F.coalesce("known", F.lit(0.0)))).cast("long").alias("n_known"),
        F.lit(lex.tokens).cast("long").alias("train_tokens"), (F.col("base") + more).alias("base_score"), (F.col("neural") + more).alias("score"),
    )
