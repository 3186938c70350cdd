"""Exceedance risk: the chance that a new E. coli sample exceeds its limit.

A logistic regression learns, from past samples, how station, season class,
calendar month, site type, outstanding-resource status and watershed size
shift the odds of an exceedance.  Training is distributed (Spark ML), station
codes are one-hot encoded as sparse vectors, and samples from stations unseen
in training fall into a shared bucket.  Samples are split by date: the model
learns from the earlier part and is judged on the later one.

Samples that are alike in all that the model reads are kept as one row with
their number, which the model takes as a weight.  The rows to learn from are
so bounded by stations and months, however many samples there are.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from attainment.functions.limits import individual_limit
from attainment.rules import Rules

CATEGORICAL = ("SiteID", "bact_season", "SiteType", "ORW", "month_txt")
GROUP = ("AU", "SiteID", "bact_season", "SiteType", "ORW")
NUMERIC = ("log_ws", "ws_missing")


def labelled_samples(tagged: DataFrame, rules: Rules = Rules()) -> DataFrame:
    """Tagged samples with a limit, labelled 1 when above it, plus model inputs."""
    limit = individual_limit(F.col("bact_season"), F.col("SiteType"), F.col("ORW"), rules)
    rows = tagged.filter(F.col("ResultValue").isNotNull()).withColumn("_limit", limit).filter(
        F.col("_limit").isNotNull()
    )
    return rows.select(
        *GROUP, "ID", "CollectionDate",
        (F.col("ResultValue") > F.col("_limit")).cast("double").alias("label"),
        F.col("month_num").cast("string").alias("month_txt"),
        F.log1p(F.coalesce(F.col("WS_SQMI"), F.lit(0.0))).alias("log_ws"),
        F.col("WS_SQMI").isNull().cast("double").alias("ws_missing"),
    ).na.fill("NA", subset=list(CATEGORICAL))


def risk_pipeline(reg_param: float = 0.01, max_iter: int = 50) -> Pipeline:
    indexer = StringIndexer(inputCols=list(CATEGORICAL), outputCols=[f"{c}_idx" for c in CATEGORICAL], handleInvalid="keep")
    encoder = OneHotEncoder(inputCols=[f"{c}_idx" for c in CATEGORICAL],
                            outputCols=[f"{c}_vec" for c in CATEGORICAL], handleInvalid="keep")
    assembler = VectorAssembler(inputCols=[f"{c}_vec" for c in CATEGORICAL] + list(NUMERIC),
                                outputCol="features")
    model = LogisticRegression(featuresCol="features", labelCol="label", weightCol="n", regParam=reg_param,
                               maxIter=max_iter)
    return Pipeline(stages=[indexer, encoder, assembler, model])


def split_by_date(samples: DataFrame, cutoff: dt.date) -> tuple[DataFrame, DataFrame]:
    """Samples before the cutoff and from it on, those alike as one row with their number `n`.

    Both parts are read many times, so they are counted once and checkpointed.
    """
    before = F.col("CollectionDate") < F.lit(cutoff)
    alike = samples.groupBy(*GROUP, "month_txt", *NUMERIC, "label", before.alias("_before")).agg(F.count(F.lit(1)).alias("n"))
    counted = alike.checkpoint(eager=True)
    return counted.filter("_before").drop("_before"), counted.filter("NOT _before").drop("_before")


def _equal_penalty(train: DataFrame, reg_param: float) -> float:
    """The penalty that weighted rows need for the model that single samples would give.

    Features are scaled by their deviation, which Spark divides by n - sum(w^2) / n for rows of
    weight w, and by n - 1 for n single samples.
    """
    n, squares = train.agg(F.sum("n"), F.sum(F.col("n").cast("double") ** 2)).first()
    return reg_param * (n - squares / n) / (n - 1) if n and n > 1 else reg_param


def fit_risk_model(train: DataFrame, folder: str, reg_param: float = 0.01) -> PipelineModel:
    """Fit on the counted samples of `train`, save the model to a new folder and return it as read back.

    A freshly fitted model keeps its training summary, and with it the session and whatever is
    registered there, which tasks cannot receive; the saved one holds only what scoring needs.
    The features are cached while the solver iterates over them.
    """
    cached = train.persist()
    try:
        risk_pipeline(_equal_penalty(cached, reg_param)).fit(cached).write().save(folder)
    finally:
        cached.unpersist()
    return PipelineModel.load(folder)


def score(model: PipelineModel, samples: DataFrame) -> DataFrame:
    """Samples with `chance`, the predicted probability of exceeding the limit."""
    scored = model.transform(samples)
    return scored.withColumn("chance", vector_to_array("probability")[1])


def held_out_auc(model: PipelineModel, test: DataFrame) -> float:
    """Area under the ROC curve on held-out samples."""
    evaluator = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction", weightCol="n")
    return evaluator.evaluate(model.transform(test))


def risk_by_station_season(model: PipelineModel, train: DataFrame, test: DataFrame) -> DataFrame:
    """Per unit, station and season: training rate, mean predicted chance and held-out rate.

    The chance is that of the held-out samples, or of the earlier ones where none is held out.
    """
    held_out = F.col("_held_out")

    def mean(value: str, rows: Column) -> Column:
        return F.sum(F.when(rows, F.col(value) * F.col("n"))) / F.sum(F.when(rows, F.col("n")))

    number = lambda rows: F.sum(F.when(rows, F.col("n")).otherwise(0))
    rows = train.withColumn("_held_out", F.lit(False)).unionByName(test.withColumn("_held_out", F.lit(True)))
    return score(model, rows).groupBy(*GROUP).agg(
        number(~held_out).alias("n_train"), mean("label", ~held_out).alias("train_rate"),
        number(held_out).alias("n_test"),
        F.coalesce(mean("chance", held_out), mean("chance", ~held_out)).alias("predicted_chance"),
        mean("label", held_out).alias("test_rate"),
    )
