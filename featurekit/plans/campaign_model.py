"""A model of the campaign outcome, trained on past contacts."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featurekit.plans.contacts import contacts
from featurekit.session import new_run_dir
from featurekit.sources.writers import store_and_reload

TEXTS = ["job", "marital", "education", "default", "housing", "loan", "contact", "month", "poutcome"]
NUMBERS = ["age", "balance", "day_of_week", "duration", "campaign", "pdays", "previous"]
MAX_STEPS = 60
RIDGE = 0.001


def model_inputs(rows: DataFrame) -> DataFrame:
    """contact_id, ``target`` (1 for yes, 0 for no, else NULL) and clean model
    inputs: texts in lower case, numbers on a logarithmic scale, NULL as a value
    of its own."""
    target = F.when(F.col("y") == "yes", 1).when(F.col("y") == "no", 0)
    columns = [F.coalesce(F.lower(F.trim(c)), F.lit("missing")).alias(c) for c in TEXTS]
    for c in NUMBERS:
        size = F.signum(F.col(c).cast("double")) * F.log1p(F.abs(F.col(c).cast("double")))
        columns += [
            F.coalesce(size, F.lit(0.0)).alias(c),
            (F.coalesce(size, F.lit(0.0)) ** 2).alias(f"{c}_squared"),
            F.col(c).isNull().cast("double").alias(f"{c}_missing"),
        ]
    return rows.select("contact_id", target.cast("int").alias("target"), *columns)


def fit_campaign_model(training: DataFrame, path: str) -> None:
    """Fit encodings and a logistic regression on ``model_inputs`` rows that
    have a target, and store them at ``path``."""
    indexed, flags = [f"{c}_index" for c in TEXTS], [f"{c}_flags" for c in TEXTS]
    numbers = [c for n in NUMBERS for c in (n, f"{n}_squared", f"{n}_missing")]
    steps = [
        StringIndexer(inputCols=TEXTS, outputCols=indexed, handleInvalid="keep"),
        OneHotEncoder(inputCols=indexed, outputCols=flags, handleInvalid="keep"),
        VectorAssembler(inputCols=[*flags, *numbers], outputCol="features"),
        LogisticRegression(labelCol="target", maxIter=MAX_STEPS, regParam=RIDGE),
    ]
    Pipeline(stages=steps).fit(training).write().save(path)


def predict_campaign_outcome(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chance of a yes for every contact with an odd number, from a model trained
    on those with even numbers and read back from storage.

    If all training contacts had the same outcome, or none is known, there is
    nothing to learn and every chance is that outcome's share, or one half.
    """
    rows = store_and_reload(spark, model_inputs(contacts(spark, tables_dir)), "campaign_inputs")
    training = rows.filter("contact_id % 2 = 0 and target is not null")
    scored = rows.filter("contact_id % 2 <> 0")
    share = training.agg(F.avg("target")).first()[0]
    if share in (None, 0.0, 1.0):
        chance = F.lit(0.5 if share is None else share)
        return scored.select("contact_id", "target", chance.alias("probability"))
    path = new_run_dir(spark, "campaign_model")
    fit_campaign_model(training, path)
    return PipelineModel.load(path).transform(scored).select(
        "contact_id", "target", vector_to_array("probability")[1].alias("probability")
    )
