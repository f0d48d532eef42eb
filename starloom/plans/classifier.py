"""Fraud scoring: a gradient-boosted tree model trained on labelled rows of the
train feed file and applied to every row of the test feed file.

Features come from the row itself: amount, wall-clock hour and weekday, the
holder's age at the event, the distance between holder and merchant, city
size, category and gender. Missing inputs get a sentinel so every row is
scored. Training and scoring are Spark ML stages, distributed like any other
job.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.geo import haversine_km
from starloom.functions.nulls import usable_amount
from starloom.plans.feed import EVENT_TIME, stored_kept_rows
from starloom.session import new_folder
from starloom.sources.publish import publish, read_version

TRAIN_FILE = "feed_train.csv"
SCORE_FILE = "feed_test.csv"
NUMERIC_FEATURES = ("f_amt", "f_hour", "f_weekday", "f_age", "f_distance", "f_city_pop")
MISSING = -1.0


# Categories are hashed into so many groups, so a feed may have any number of them.
GROUPS = 127


def with_features(df: DataFrame) -> DataFrame:
    """Adds the numeric feature columns; a missing input becomes -1."""
    ts = F.col(EVENT_TIME)
    amt = usable_amount(F.col("amt"))
    feats = {
        "f_amt": F.log1p(F.greatest(F.least(amt, F.lit(1e12)), F.lit(0.0))),
        "f_hour": F.hour(ts).cast("double"),
        "f_weekday": F.weekday(ts).cast("double"),
        "f_age": (F.datediff(ts.cast("date"), F.col("dob")) / 365.25).cast("double"),
        "f_distance": haversine_km(F.col("lat"), F.col("long"), F.col("merch_lat"), F.col("merch_long")),
        "f_city_pop": F.log1p(F.greatest(F.col("city_pop").cast("double"), F.lit(0.0))),
    }
    folded = {f"{c}_group": F.pmod(F.xxhash64(F.lower(F.trim(c))), F.lit(GROUPS)).cast("string") for c in ("category", "gender")}
    return df.withColumns({k: F.coalesce(F.when(~F.isnan(v), v), F.lit(MISSING)) for k, v in feats.items()} | folded)


def fraud_pipeline(seed: int = 7) -> Pipeline:
    """Index the groups of category and gender, assemble features, fit boosted trees."""
    return Pipeline(stages=[
        StringIndexer(inputCols=["category_group", "gender_group"], outputCols=["f_category", "f_gender"],
                      handleInvalid="keep"),
        VectorAssembler(inputCols=[*NUMERIC_FEATURES, "f_category", "f_gender"], outputCol="features",
                        handleInvalid="keep"),
        GBTClassifier(labelCol="label", featuresCol="features", maxIter=30, maxDepth=5, seed=seed,
                      maxBins=GROUPS + 1),
    ])


def train(kept: DataFrame) -> PipelineModel:
    """Fits the model on labelled rows of the train file."""
    rows = kept.where((F.col("src_file") == TRAIN_FILE) & F.col("is_fraud").isin(0, 1))
    return fraud_pipeline().fit(with_features(rows).withColumn("label", F.col("is_fraud").cast("double")))


def score(model: PipelineModel, kept: DataFrame) -> DataFrame:
    """Fraud probability of every kept row of the test file."""
    rows = with_features(kept.where(F.col("src_file") == SCORE_FILE))
    out = model.transform(rows)
    return out.select("trans_num", vector_to_array("probability")[1].alias("fraud_score"))


def fraud_classifier(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Trains on the train file, saves the model, publishes and returns the scores."""
    root = out_dir or new_folder(spark, "fraud_classifier")
    kept = stored_kept_rows(spark, tables_dir)
    model = train(kept)
    model.write().save(f"{root}/model")
    written = publish(spark, root, {"scores": score(PipelineModel.load(f"{root}/model"), kept)})
    return read_version(spark, written["scores"])
