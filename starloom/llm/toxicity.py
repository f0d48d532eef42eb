"""Toxicity scores from weak supervision.

Many voters look at each document: lexicons of word beginnings that mark toxic
text, and patterns of shouting. No voter is trusted as such. A generative label
model estimates from their agreements over the whole corpus how often each one
fires on toxic and on clean text, and which of them repeat each other. Its
posterior labels train a linear classifier over word beginnings, which scores
every document and also knows words that no lexicon has.

Lexicons are found in labelled documents, so a new language or slang needs
labels only. Word beginnings instead of words catch inflected and compound
forms. At most ``SAMPLE`` labelled documents are used for lexicons and for the
classifier; the label model counts over all documents.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.text_batches import text_slices
from starloom.session import materialize

#: Labelled documents that lexicons and classifier are fitted on, at most.
SAMPLE = 20_000
#: Lengths of the word beginnings that serve as terms; a shorter word is a term as a whole.
BEGINNINGS = (4, 5, 6)
LEXICONS = 8
#: Share of toxic documents a term must be in, and share of its documents that must be toxic for a lexicon.
SUPPORT, PRECISION = 0.006, 0.9
#: Terms the classifier weighs.
FEATURES = 2000


def terms(text: str | None) -> set[str]:
    """Beginnings of the words of a text, lower-cased."""
    words = set((text or "").lower().split())
    return {w[:n] for n in BEGINNINGS for w in words}


def patterns(text: str | None) -> list[bool]:
    """Voters that look at form: repeated exclamation marks, and mostly capitals."""
    text = text or ""
    return ["!!" in text, len(text) > 20 and sum(map(str.isupper, text)) > 0.5 * len(text)]


class LabelModel(NamedTuple):
    prior: float
    toxic: np.ndarray
    clean: np.ndarray
    weight: np.ndarray

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Probability that rows of votes (1: fires, 0: abstains) come from toxic documents."""
        score = np.log(self.prior / (1 - self.prior)) + votes @ (self.weight * np.log(self.toxic / self.clean))
        return 1 / (1 + np.exp(-np.clip(score, -30, 30)))


def fit_label_model(together: np.ndarray, n: int, prior: float) -> LabelModel:
    """Voters' rates from how often each two of them fire ``together`` (once each on the diagonal) in n documents.

    Voters that are independent given the label have covariances d_i * d_j, so
    any three of them give each d (their median is used). What covariance is
    left between two voters is correlation of their own; such voters share one vote.
    """
    k, rate = len(together), np.diag(together) / max(1, n)
    cov = together / max(1, n) - np.outer(rate, rate)
    d = np.zeros(k)
    for i in range(k):
        found = [cov[i, a] * cov[i, b] / cov[a, b] for a in range(k) for b in range(a)
                 if i not in (a, b) and min(cov[i, a], cov[i, b], cov[a, b]) > 0]
        if found:
            d[i] = np.sqrt(np.median(found))
        elif i < LEXICONS:  # too few voters fire together; a lexicon's terms were chosen for their precision
            d[i] = rate[i] * (PRECISION / prior - (1 - PRECISION) / (1 - prior)) * np.sqrt(prior * (1 - prior))
    gap = np.minimum(d / np.sqrt(prior * (1 - prior)), rate / prior)
    spread = np.sqrt(np.maximum(rate * (1 - rate), 1e-12))
    own = (cov - np.outer(d, d)) / np.outer(spread, spread)
    np.fill_diagonal(own, 0)
    return LabelModel(prior, np.clip(rate + (1 - prior) * gap, 1e-4, 1 - 1e-4), np.clip(rate - prior * gap, 1e-4, 1 - 1e-4),
                      1 / (1 + np.where(own > 0.1, own, 0).sum(1)))


class Voters:
    """Lexicons of terms, and the patterns."""

    def __init__(self, lexicon: list[str]):
        self.of = {t: i % LEXICONS for i, t in enumerate(lexicon)}

    def votes(self, text: str | None, found: set[str]) -> np.ndarray:
        out = np.zeros(LEXICONS + 2)
        out[[self.of[t] for t in found & self.of.keys()]] = 1
        out[LEXICONS:] = patterns(text)
        return out


def _count_terms(docs: DataFrame, among: set[str] | None) -> DataFrame:
    """Documents that hold each term (of ``among``, if given)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n: Counter = Counter()
        for b in text_slices(batches):
            for text in b.column(0).to_pylist():
                n.update(terms(text) if among is None else terms(text) & among)
        if n:
            yield pa.record_batch({"term": list(n), "n": list(n.values())})

    return docs.select("text").mapInArrow(run, "term string, n long").groupBy("term").agg(F.sum("n").alias("n"))


def labelled_sample(docs: DataFrame, labels: DataFrame, usable: Column) -> DataFrame:
    """text and toxic of at most about SAMPLE labelled documents, picked by a hash of doc_id."""
    known = labels.where(F.col("toxic").isNotNull() & F.col("doc_id").isNotNull() & usable).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    share = min(1.0, SAMPLE / max(1, known.count()))
    picked = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < int(share * (1 << 20)))
    return materialize(docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id").select("text", "toxic"), "toxicity_sample")


def find_terms(sample: DataFrame) -> tuple[list[str], list[str], float]:
    """Lexicon terms, classifier terms (both by how well they tell the labels apart) and the share of toxic documents."""
    size = {r["toxic"]: r["count"] for r in sample.groupBy("toxic").count().collect()}
    toxic, clean = size.get(1, 0), size.get(0, 0)
    least = max(4, SUPPORT * toxic)
    hits = {r["term"]: r["n"] for r in _count_terms(sample.where("toxic = 1"), None).where(F.col("n") >= least).collect()}
    other = {r["term"]: r["n"] for r in _count_terms(sample.where("toxic = 0"), set(hits)).collect()}
    rate = {t: ((n + 0.5) / (toxic + 1)) / ((other.get(t, 0) + 0.5) / (clean + 1)) for t, n in hits.items()}
    strong = {t for t, n in hits.items() if n >= PRECISION * (n + other.get(t, 0))}
    lexicon = [t for t in strong if not any(t[:n] in strong for n in range(1, len(t)))]
    by_use = lambda t: (-hits[t], t)
    tell = lambda t: (-abs(np.log(rate[t])) * np.sqrt(hits[t]), t)
    return sorted(lexicon, key=by_use), sorted(hits, key=tell)[:FEATURES], (toxic + 1) / (toxic + clean + 2)


def fit(docs: DataFrame, labels: DataFrame, usable: Column) -> tuple[dict[str, float], float]:
    """Weights of terms and the intercept of the classifier, from labels in ``usable`` rows."""
    sample = labelled_sample(docs, labels, usable)
    lexicon, features, prior = find_terms(sample)
    voters, known = Voters(lexicon), set(features)

    def agree(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, n = np.zeros((LEXICONS + 2,) * 2), 0
        for b in text_slices(batches):
            for text in b.column(0).to_pylist():
                v = voters.votes(text, terms(text))
                n += 1
                if v.any():
                    total += np.outer(v, v)
        yield pa.record_batch({"pair": np.arange(total.size + 1), "n": np.append(total.ravel(), n).astype(np.int64)})

    counts = docs.select("text").mapInArrow(agree, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))
    counts = np.array([r["n"] for r in counts.orderBy("pair").collect()] or [0] * ((LEXICONS + 2) ** 2 + 1))
    model = fit_label_model(counts[:-1].reshape(LEXICONS + 2, -1), int(counts[-1]), prior)

    def examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in text_slices(batches):
            found = [(t, terms(t)) for t in b.column(0).to_pylist()]
            votes = np.array([voters.votes(*f) for f in found]).reshape(-1, LEXICONS + 2)
            yield pa.record_batch({"terms": pa.array([sorted(f & known) for _, f in found], pa.list_(pa.string())),
                                   "p": model.posterior(votes)})

    if not features:
        return {}, float(np.log(prior / (1 - prior)))
    # A posterior of p is an example of either label, weighing p and 1 - p.
    either = F.explode(F.array(F.struct(F.lit(1.0).alias("label"), F.col("p").alias("weight")),
                               F.struct(F.lit(0.0).alias("label"), (1 - F.col("p")).alias("weight"))))
    rows = materialize(sample.select("text").mapInArrow(examples, "terms array<string>, p double")
                       .select("terms", either.alias("e")).select("terms", "e.*").where("weight > 0.001"), "toxicity_examples")
    vectors = CountVectorizerModel.from_vocabulary(features, "terms", "features", minTF=1.0, binary=True).transform(rows)
    fitted = LogisticRegression(weightCol="weight", maxIter=40, regParam=1e-4, elasticNetParam=0.5, standardization=False).fit(vectors)
    return {t: float(w) for t, w in zip(features, fitted.coefficients.toArray()) if w}, float(fitted.intercept)


def score(docs: DataFrame, weights: dict[str, float], intercept: float) -> DataFrame:
    """``docs`` with ``toxicity`` from 0 to 1. A null or empty text gets the score of a text without known terms."""
    schema = docs.drop("toxicity").withColumn("toxicity", F.lit(0.0)).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in text_slices(batches, "text"):
            found = [intercept + sum(weights[t] for t in sorted(terms(x) & weights.keys())) for x in b.column("text").to_pylist()]
            yield b.append_column("toxicity", pa.array(1 / (1 + np.exp(-np.clip(np.array(found, float), -30, 30)))))

    return docs.drop("toxicity").mapInArrow(run, schema)


def held_out(doc_id: Column) -> Column:
    """A fifth of the documents, whose labels are never learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def toxicity_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` with ``toxicity``. Repeated rows are scored alike; without labels all scores are the prior."""
    return score(docs, *fit(docs, labels, ~held_out(F.col("doc_id"))))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, and whether its label was held out."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    scored = toxicity_scores(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), F.col("toxicity").alias("score"),
                         (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))
