"""Language of a text, from its character n-grams.

A multinomial logistic regression over the TF-IDF weights of hashed n-grams of up
to ``LONGEST`` characters. Letters are lower-cased, all else counts as white space.
Document frequencies are counted over all texts that may be learned from. The
weights are learned from a sample of at most ``SAMPLE`` texts a language, by
follow-the-regularised-leader with an elastic net: tasks learn from their share of
the sample, and their weights are averaged. A temperature, fitted to texts of the
sample that no task learned from, turns the scores into probabilities.

A text's TF-IDF weights are divided by their sum, so its score is a mean over the
places of the text: one look-up for each n-gram, with nothing to group, however
long the text is.

Texts without a letter, null ones included, and all texts if nothing could be
learned, have the language ``und`` and the probability 0.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.session import materialize

LONGEST = 3
#: N-grams are hashed to two to this power features.
BITS = 18
#: Labelled texts to learn from, for each language; a fifth of them sets the temperature.
SAMPLE = 2_000
#: Tasks that learn from a share of the sample each, and how often they go through it.
LEARNERS, PASSES = 8, 3
#: Sum of a text's weights; steps of learning; elastic net, on a weight's size and its square.
TOTAL, ALPHA, BETA, L1, L2 = 50.0, 0.3, 1.0, 0.02, 0.02
#: Characters scored at once, times languages.
AT_ONCE = 2_000_000
UNKNOWN = "und"


class Model(NamedTuple):
    """Languages, their constants, and per feature its idf and its weight for each language."""

    languages: list[str]
    constant: np.ndarray
    idf: np.ndarray
    weight: np.ndarray
    temperature: float


@lru_cache(maxsize=1)
def plain_letters() -> np.ndarray:
    """Per code point the lower-case letter, or a space for what is no letter."""
    lower = (c.lower()[0] if c.isalpha() else " " for c in map(chr, range(0x110000)))
    return np.fromiter(map(ord, lower), np.uint32, 0x110000)


def features(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features at each place, LONGEST in a row; where each text begins, one more at the end; and which texts have a letter."""
    gap = " " * LONGEST  # n-grams never reach into the text before
    joined = gap + gap.join(texts) + gap
    codes = plain_letters()[np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), "<u4")]
    begins = np.cumsum([0, *(len(t) + LONGEST for t in texts)])
    upto = np.append(0, np.cumsum(codes != 32))
    found, shifted = np.empty((len(codes) - LONGEST, LONGEST), np.uint32), codes.copy()
    for k in range(LONGEST):
        if k:
            shifted[k:] = shifted[k:] * np.uint32(0x01000193) + codes[:-k]
        found[:, k] = (shifted[LONGEST:] + np.uint32(k)) * np.uint32(0x9E3779B1) >> np.uint32(32 - BITS)
    return found, begins, np.diff(upto[begins + LONGEST]) > 0


def some_texts(texts: list[str], at_once: int) -> Iterator[list[str]]:
    """Runs of texts of about ``at_once`` characters; a longer text is alone."""
    at = size = 0
    for i, text in enumerate(texts):
        if size and size + len(text) > at_once:
            yield texts[at:i]
            at, size = i, 0
        size += len(text) + LONGEST
    if texts:
        yield texts[at:]


def inverse_frequencies(docs: DataFrame) -> np.ndarray:
    """Per feature, the logarithm of the texts over those that have it, plus one."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, texts = np.zeros(1 << BITS, np.int64), 0
        for batch in batches:
            for some in some_texts([t or "" for t in batch.column(0).to_pylist()], AT_ONCE):
                found, begins, _ = features(some)
                for a, b in zip(begins, begins[1:]):
                    counts[found[a:b].ravel()] += 1  # once a text, as repeats in one index count once
                texts += len(some)
        at = np.flatnonzero(counts)
        yield pa.record_batch({"feature": np.append(at, -1), "n": np.append(counts[at], texts)})

    rows = docs.select("text").mapInArrow(run, "feature long, n long").groupBy("feature").agg(F.sum("n").alias("n"))
    table = rows.toArrow()  # a row a feature at most
    n = np.zeros((1 << BITS) + 1, np.int64)
    n[table["feature"].to_numpy()] = table["n"].to_numpy()
    return (1 + np.log((1 + n[-1]) / (1 + n[:-1]))).astype(np.float32)


def learn(texts: list[str], labels: np.ndarray, idf: np.ndarray, languages: int) -> np.ndarray:
    """Weights per feature and language, the constants last, after PASSES over the texts."""
    z, n = np.zeros(((1 << BITS) + 1, languages)), np.zeros(((1 << BITS) + 1, languages))
    rows = []
    for text in texts:
        at, times = np.unique(features([text])[0], return_counts=True)
        x = times * idf[at]
        rows.append((np.append(at, 1 << BITS), np.append(x * (TOTAL / x.sum()), 1.0)[:, None]))
    weight = lambda z, n: np.where(np.abs(z) > L1, (np.sign(z) * L1 - z) / ((BETA + np.sqrt(n)) / ALPHA + L2), 0)
    for i in np.tile(np.arange(len(rows)), PASSES):
        at, x = rows[i]
        w, seen = weight(z[at], n[at]), n[at]
        score = (x * w).sum(0)
        p = np.exp(score - score.max())
        p /= p.sum()
        p[labels[i]] -= 1
        slope = p * x
        n[at] += slope ** 2
        z[at] += slope - (np.sqrt(n[at]) - np.sqrt(seen)) / ALPHA * w
    return weight(z, n)


def scores(texts: list[str], model: Model) -> tuple[np.ndarray, np.ndarray]:
    """Score per text and language, and which texts have a letter."""
    found, begins, letters = features(texts)
    total, places = np.zeros((len(texts), len(model.languages))), np.zeros(len(texts))
    for k in range(LONGEST):
        idf = model.idf[found[:, k]]
        places += np.add.reduceat(idf, begins[:-1], dtype=np.float64)
        total += np.add.reduceat(model.weight[found[:, k]], begins[:-1], axis=0, dtype=np.float64)
    return total * (TOTAL / places[:, None]) + model.constant, letters


def fitted_temperature(score: np.ndarray, label: np.ndarray) -> float:
    """The divisor of the scores with which the labels are likeliest.

    One text more of another language is imagined, so that labels without a single
    error do not make every later text certain.
    """
    if score.size == 0 or score.shape[1] == 1:
        return 1.0
    wrong = 1 / (len(score) + 2)
    share = np.full(score.shape, wrong / (score.shape[1] - 1))
    share[np.arange(len(score)), label] = 1 - wrong

    def surprise(t: float) -> float:
        s = (score - score.max(1, keepdims=True)) / t
        return float((share * (np.log(np.exp(s).sum(1, keepdims=True)) - s)).sum())

    return min(np.geomspace(0.05, 20, 121).tolist(), key=surprise)


def train(docs: DataFrame) -> Model | None:
    """The model of ``docs`` (doc_id, text, lang); rows without text or lang teach nothing. None if no row is left."""
    docs = docs.where("text is not null and lang is not null").select("doc_id", "text", "lang")
    first = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    ids = docs.select("doc_id", "lang").distinct().withColumn("rank", F.row_number().over(first)).where(F.col("rank") <= SAMPLE)
    sample = docs.join(F.broadcast(ids), ["doc_id", "lang"]).dropDuplicates(["doc_id", "lang"])  # ids: SAMPLE a language
    sample = materialize(sample, "language_sample")
    languages = sorted(r[0] for r in sample.select("lang").distinct().collect())
    if not languages:
        return None
    idf, place = inverse_frequencies(docs), {lang: i for i, lang in enumerate(languages)}
    held = docs.sparkSession.sparkContext.broadcast(idf)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts, labels = [], []
        for batch in batches:
            texts += batch.column(0).to_pylist()
            labels += [place[lang] for lang in batch.column(1).to_pylist()]
        if texts:
            weight = learn(texts, np.array(labels), held.value, len(languages))
            at, lang = np.nonzero(weight)
            yield pa.record_batch({"feature": np.append(at, -1), "language": np.append(lang, 0), "weight": np.append(weight[at, lang], 1.0)})

    teaches = (F.col("rank") % 5 > 0) | (F.col("rank") == 1)
    dealt = sample.where(teaches).repartition(LEARNERS, "rank").sortWithinPartitions("rank", "lang").select("text", "lang")
    learned = dealt.mapInArrow(run, "feature long, language long, weight double").groupBy("feature", "language").agg(
        F.sum("weight").alias("weight")).toArrow()  # the weights of one model
    weight = np.zeros(((1 << BITS) + 2, len(languages)), np.float32)  # last row: how many tasks learned
    weight[learned["feature"].to_numpy(), learned["language"].to_numpy()] = learned["weight"].to_numpy()
    weight = weight[:-1] / weight[-1, 0]
    model = Model(languages, weight[-1], idf, weight[:-1] * idf[:, None], 1.0)
    apart = scored(sample.where(~teaches), model, ["lang"]).toArrow()  # at most SAMPLE / 5 rows a language
    score = np.array(apart["scores"].to_pylist()).reshape(-1, len(languages))
    return model._replace(temperature=fitted_temperature(score, np.array([place[x] for x in apart["lang"].to_pylist()], int)))


def scored(docs: DataFrame, model: Model, keep: list[str]) -> DataFrame:
    """The columns ``keep`` with the ``scores`` of all languages, and whether the text has ``letters``."""
    held = docs.sparkSession.sparkContext.broadcast(model)  # two to the power BITS weights a language
    schema = docs.select(*keep).withColumns({"scores": F.array(F.lit(0.0)), "letters": F.lit(True)}).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = held.value
        for batch in batches:
            texts = [t or "" for t in batch.column(0).to_pylist()]
            found = [scores(some, model) for some in some_texts(texts, AT_ONCE // len(model.languages))]
            if found:
                lists = pa.FixedSizeListArray.from_arrays(np.concatenate([s for s, _ in found]).ravel(), len(model.languages))
                yield pa.record_batch([*batch.columns[1:], lists.cast(pa.list_(pa.float64())), pa.array(np.concatenate([x for _, x in found]))],
                                      [*keep, "scores", "letters"])

    return docs.select("text", *keep).mapInArrow(run, schema)


def predict(docs: DataFrame, model: Model | None, keep: list[str]) -> DataFrame:
    """The columns ``keep`` of ``docs`` with the likeliest language, ``lang_pred``, and its probability, ``score``."""
    if model is None:
        return docs.select(*keep, F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
    best = F.array_max("scores")
    share = F.aggregate("scores", F.lit(0.0), lambda total, s: total + F.exp((s - best) / model.temperature))
    names = F.array(*map(F.lit, model.languages))
    return scored(docs, model, keep).select(
        *keep, F.when(F.col("letters"), names[F.array_position("scores", best) - 1]).otherwise(UNKNOWN).alias("lang_pred"),
        F.when(F.col("letters"), 1 / share).otherwise(0.0).alias("score"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicts the language of every document with a model of four fifths of them."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text", "lang")
    docs = docs.withColumn("held_out", F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False)))
    return predict(docs, train(docs.where(~F.col("held_out"))), ["doc_id", "held_out"])
