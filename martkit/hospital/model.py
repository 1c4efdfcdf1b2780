"""30-day readmission risk: a Spark ML model trained on earlier encounters.

Features are the encounter's own staged columns (not its ids or its outcome): the
low-cardinality categorical columns are indexed and one-hot encoded, and counts enter as
numbers with a missing-value flag. A regularized logistic
regression is trained on current encounters landed before a cutoff and evaluated (area
under the ROC curve) on the rest; everything runs as distributed Spark ML stages.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.functions.text import utc_instant
from martkit.hospital.schema import MEDICATIONS, READMITTED_30, STAGED_TYPES

EXCLUDED = ("encounter_id", "patient_id", "readmitted")
NUMERIC = [c for c, t in STAGED_TYPES.items() if t in ("int", "bigint") and c not in EXCLUDED]
# Low-cardinality categorical columns; free text (specialty) and raw codes are left out,
# because on modest training sets they add thousands of sparse, noisy indicators.
CATEGORICAL = [
    "race",
    "gender",
    "age",
    "max_glu_serum",
    "a1c_result",
    *MEDICATIONS,
    "change",
    "diabetes_medication",
    "admission_type_id_cat",
    "discharge_disposition_id_cat",
    "admission_source_id_cat",
]
LOOKUP_KEYS = ["admission_type_id", "discharge_disposition_id", "admission_source_id"]


def readmission_features(encounters: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Label and raw feature columns of staged encounters (one row per input row)."""
    cols = [
        F.col("encounter_id"),
        *[F.col(k) for k in keep],
        (F.col("readmitted") == READMITTED_30).cast("double").alias("label"),
    ]
    for c in CATEGORICAL:
        if c.endswith("_cat"):
            source = F.col(c[: -len("_cat")]).cast("string")
        else:
            source = F.col(c)
        cols.append(F.coalesce(source, F.lit("<missing>")).alias(c))
    for c in NUMERIC:
        cols.append(F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c))
        cols.append(F.col(c).isNull().cast("double").alias(f"{c}_missing"))
    return encounters.select(*cols).withColumn("label", F.coalesce("label", F.lit(0.0)))


def feature_pipeline() -> Pipeline:
    """The stages that turn raw feature columns into one vector."""
    indexed = [f"{c}_idx" for c in CATEGORICAL]
    encoded = [f"{c}_vec" for c in CATEGORICAL]
    numeric = NUMERIC + [f"{c}_missing" for c in NUMERIC]
    return Pipeline(
        stages=[
            StringIndexer(inputCols=CATEGORICAL, outputCols=indexed, handleInvalid="keep"),
            OneHotEncoder(inputCols=indexed, outputCols=encoded, handleInvalid="keep"),
            VectorAssembler(inputCols=encoded + numeric, outputCol="features"),
        ]
    )


def readmission_regression() -> LogisticRegression:
    return LogisticRegression(maxIter=20, regParam=0.01, elasticNetParam=0.0, standardization=True)


def _materialized_features(current: DataFrame, cutoff: str) -> DataFrame:
    """Feature rows with a ``train`` flag, checkpointed to the shared folder.

    Training passes over the data many times (index fitting, optimizer iterations,
    evaluation); the checkpoint cuts the lineage back to the parsed lines so those passes
    read stored features instead of re-parsing the landed files.
    """
    from martkit.session import shared_dir

    shared_dir(current.sparkSession)
    flagged = current.withColumn("_train", F.col("landed_at") < utc_instant(cutoff))
    return readmission_features(flagged, keep=("_train",)).checkpoint(eager=True)


def _fit(features: DataFrame, model_path: str | None) -> tuple[PipelineModel, DataFrame]:
    """Train on the rows flagged ``_train``; save the model to ``model_path``, which must be new.

    Also returns all rows with their risk. Vectors are made once and stored, because making them takes longer
    than training or scoring, which both read them.
    """
    to_vectors = feature_pipeline().fit(features.where(F.col("_train")))
    vectors = to_vectors.transform(features).select("encounter_id", "_train", "label", "features").checkpoint(eager=True)
    regression = readmission_regression().fit(vectors.where(F.col("_train")))
    model = PipelineModel([*to_vectors.stages, regression])
    if model_path:
        model.save(model_path)
    return model, _with_risk(regression.transform(vectors))


def _with_risk(scored: DataFrame) -> DataFrame:
    return scored.withColumn("risk", vector_to_array("probability")[1])


def fit_readmission_model(current: DataFrame, cutoff: str, model_path: str | None = None) -> tuple[PipelineModel, DataFrame]:
    """Train on current encounters landed before ``cutoff``; evaluate on the rest.

    Returns the fitted model (saved to ``model_path`` when given) and the one-row
    evaluation ``(train_rows, test_rows, positive_rate_test, auc)``.
    """
    features = _materialized_features(current, cutoff)
    model, scored = _fit(features, model_path)
    scored = scored.where(~F.col("_train")).select("risk", "label")
    test_rows = features.where(~F.col("_train")).count()
    auc = (
        BinaryClassificationEvaluator(rawPredictionCol="risk", labelCol="label", metricName="areaUnderROC").evaluate(scored)
        if test_rows
        else float("nan")
    )
    metrics = features.agg(
        F.count_if(F.col("_train")).alias("train_rows"),
        F.count_if(~F.col("_train")).alias("test_rows"),
        F.coalesce(F.avg(F.when(~F.col("_train"), F.col("label"))), F.lit(0.0)).alias("positive_rate_test"),
    ).select("train_rows", "test_rows", "positive_rate_test", F.lit(float(auc)).alias("auc"))
    return model, metrics


def _exists(spark: SparkSession, path: str) -> bool:
    location = spark._jvm.org.apache.hadoop.fs.Path(path)
    return location.getFileSystem(spark._jsc.hadoopConfiguration()).exists(location)


def risk_scores(current: DataFrame, cutoff: str, model_path: str | None = None) -> DataFrame:
    """``(encounter_id, risk)`` for every current encounter, from a model trained before ``cutoff``.

    A model saved at ``model_path`` is reused; otherwise one is trained (and saved there).
    """
    if model_path and _exists(current.sparkSession, model_path):
        scored = _with_risk(PipelineModel.load(model_path).transform(readmission_features(current)))
    else:
        _, scored = _fit(_materialized_features(current, cutoff), model_path)
    return scored.select("encounter_id", "risk")
