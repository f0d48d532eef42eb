"""Prepares the document corpus for training, stage by stage.

Documents that a language model of trusted text finds unlikely go, then toxic
ones; of near duplicates one stays; sources are mixed to their target weights;
what remains is encoded. Every stage takes ``(spark, docs, tables_dir)`` and all
rows that the one before it kept. ``run`` writes each stage's result as Parquet
under the session's ``spark.checkpoint.dir`` and reads it back, so a failed
executor costs part of one stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm import language_model, mixture, sentence_pieces, simhash, toxicity
from starloom.session import materialize


def _labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/labels.parquet")


def keep_fluent(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents whose perplexity is within the range of trusted text. Empty texts stay."""
    labels = _labels(spark, tables_dir)
    scored = language_model.add_perplexity(docs, language_model.train(docs, labels))
    limits = language_model.limits(materialize(scored.select("doc_id", "lang", "perplexity"), "perplexity"), labels)
    return language_model.judge(scored, limits).where("kept").select(docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents with a toxicity below one half."""
    return toxicity.toxicity_scores(docs, _labels(spark, tables_dir)).where("toxicity < 0.5").select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One row of every group within three bits of SimHash: that with the smallest doc_id, or any if none has one."""
    rows = materialize(docs.withColumn("_row", F.monotonically_increasing_id()), "numbered_documents")
    groups = simhash.near_duplicate_groups(rows.select(F.col("_row").alias("doc_id"), "text"))
    members = groups.select(F.col("doc_id").alias("_row"), "component_id").join(rows.select("_row", "doc_id"), "_row")
    first = members.groupBy("component_id").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "_row")).alias("first"))
    return rows.join(first.select("first._row"), "_row", "left_semi").select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The mixture of sources: documents it uses twice come twice, those it leaves out are gone."""
    mixed = mixture.mix_documents(docs)
    return mixed.withColumn("_copy", F.explode(F.array_repeat(F.lit(1), F.col("copies").cast("int")))).select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """doc_id, SentencePiece ids, and the text decoded from them."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return sentence_pieces.decode_documents(sentence_pieces.encode_documents(docs, model), model)


STAGES = [
    ("quality classifier", keep_fluent),
    ("toxicity", drop_toxic),
    ("simhash near-dedup", drop_near_duplicates),
    ("mixing sources to target weights", mix_sources),
    ("sentencepiece encoding and decoding", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the table ``documents``."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, tables_dir), name.replace(" ", "_"))
    return docs
