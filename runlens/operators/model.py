"""Win-probability model: the chance a run is won from its ascension level,
character, expansion flag and the set of packs it played with.

A Spark ML pipeline (string indexing, one-hot encoding, a binary bag of
packs, logistic regression) is trained on runs from files before a cut-off
month and scores the runs from that month on. Training is distributed
(L-BFGS over partitions); the model's size is the feature vocabulary.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import trim_spaces

# Runs in files from this month on are scored; earlier runs train the model.
SCORE_FROM = (2025, 7)
REG_PARAM = 0.01


def run_features(events: DataFrame) -> DataFrame:
    """Model inputs per run: level and character as category strings, the
    expansion flag, the distinct packs of its pack list, and the label."""
    packs = F.array_distinct(F.filter(
        F.transform(F.split(F.coalesce("current_packs_csv", F.lit("")), ",", -1), trim_spaces),
        lambda p: p != ""))
    return events.select(
        "line_id", "year", "month",
        F.col("ascension_level").cast("string").alias("level_cat"),
        F.coalesce("character", F.lit("<none>")).alias("character_cat"),
        F.col("expansion_enabled").cast("double").alias("expansion"),
        packs.alias("packs"),
        F.col("victory").cast("double").alias("label"))


def _pipeline() -> Pipeline:
    return Pipeline(stages=[
        StringIndexer(inputCols=["level_cat", "character_cat"], outputCols=["level_ix", "character_ix"],
                      handleInvalid="keep"),
        OneHotEncoder(inputCols=["level_ix", "character_ix"], outputCols=["level_vec", "character_vec"],
                      handleInvalid="keep"),
        CountVectorizer(inputCol="packs", outputCol="packs_vec", binary=True, minDF=1.0, vocabSize=2**31 - 1),
        VectorAssembler(inputCols=["level_vec", "character_vec", "expansion", "packs_vec"],
                        outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", regParam=REG_PARAM,
                           elasticNetParam=0.0, maxIter=200),
    ])


def is_training(year: str = "year", month: str = "month", score_from=SCORE_FROM) -> F.Column:
    return (F.col(year) * 100 + F.col(month)) < F.lit(score_from[0] * 100 + score_from[1])


def win_probability_model(events: DataFrame, score_from=SCORE_FROM) -> DataFrame:
    """Train on runs before ``score_from`` (file year, month) and return
    ``(line_id, win_probability)`` for every run from then on."""
    feats = run_features(events)
    train = feats.where(is_training(score_from=score_from))
    score = feats.where(~is_training(score_from=score_from))
    model = _pipeline().fit(train)
    return (model.transform(score)
            .select("line_id", vector_to_array("probability")[1].alias("win_probability")))


def level_rate_baseline(events: DataFrame, score_from=SCORE_FROM) -> DataFrame:
    """Baseline predictor: each scored run gets its level's training win
    rate. Used to judge the model (mean log loss)."""
    feats = events.select("line_id", "year", "month", "ascension_level", "victory")
    rates = (feats.where(is_training(score_from=score_from))
             .groupBy("ascension_level").agg(F.avg(F.col("victory").cast("double")).alias("p")))
    return (feats.where(~is_training(score_from=score_from))
            .join(rates, "ascension_level", "left")
            .select("line_id", "p"))


def mean_log_loss(predictions: DataFrame, events: DataFrame, prob: str) -> float:
    """Mean log loss of clipped probabilities against the runs' outcomes."""
    p = F.least(F.greatest(F.col(prob), F.lit(0.001)), F.lit(0.999))
    y = F.col("victory").cast("double")
    loss = -(y * F.log(p) + (1 - y) * F.log(1 - p))
    return predictions.join(events.select("line_id", "victory"), "line_id").agg(F.avg(loss)).first()[0]
