"""Churn risk: learn 12-month churn from the profile a year earlier, score today's patients.

Training rows are the patients of the profile at ``as_of`` minus 12 months,
computed over the appointment rows loaded by then (what the report could see
at the time).  The label is whether the patient churned by ``as_of``: its
current 12-month churn flag, or absence from the current profile (no
completed visit in the whole window).  Features come from visit history only,
so lookup repeats do not repeat a patient.  The model is Spark ML's
logistic regression, trained with distributed aggregation; scoring is a
``transform`` over the current profile.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitwise.config import ReportConfig, months_before
from visitwise.functions import expressions as E
from visitwise.plans.profile import CHURN_12, patient_profile
from visitwise.sources.tables import Sources, new_run_dir, publish_table

NUMERIC = ("total_visits", "months_since_visit", "age_order", "count_missing", "booked", "future_booking", "trainee", "new")


#: Columns of the profile that features are made from, besides the visit counts.
FEATURE_SOURCES = (
    "mrn", "total_visits", "most_recent_visit", "age_bucket_order", "next_scheduled_appt", "is_resident", "new_patient",
    "ucop_pcp_population", "pcp_population", "most_recent_financial_class",
)


def patient_features(profile: DataFrame, cfg: ReportConfig) -> DataFrame:
    """One row per patient: visit-history features of the profile at ``cfg``'s instant."""
    now = E.reference_time(cfg)
    counts = [f"{p}_visit_count" for p, _ in cfg.specialties]
    base = profile.select(
        "mrn",
        F.col("total_visits").cast("double").alias("total_visits"),
        E.month_diff("most_recent_visit", now).cast("double").alias("months_since_visit"),
        F.col("age_bucket_order").cast("double").alias("age_order"),
        F.col("c_visit_count").isNull().cast("double").alias("count_missing"),
        F.col("next_scheduled_appt").isNotNull().cast("double").alias("booked"),
        F.coalesce(F.col("next_scheduled_appt") >= now, F.lit(False)).cast("double").alias("future_booking"),
        (F.col("is_resident") == "TRUE").cast("double").alias("trainee"),
        (F.col("new_patient") == "TRUE").cast("double").alias("new"),
        F.coalesce(F.col("ucop_pcp_population") == "TRUE", F.lit(False)).cast("double").alias("panel"),
        F.coalesce(F.col("pcp_population") == "TRUE", F.lit(False)).cast("double").alias("pcp"),
        F.col("most_recent_financial_class").alias("payer_class"),
        *[F.coalesce(F.col(c), F.lit(0)).cast("double").alias(c) for c in counts],
    )
    return base.distinct()


def training_set(src: Sources, cfg: ReportConfig, horizon_months: int = 12, profile: DataFrame | None = None) -> DataFrame:
    """Features a year before ``cfg``'s instant, labelled with churn by that instant, which ``profile`` gives if it is at hand."""
    cfg = cfg.resolved()
    then = replace(cfg, as_of=months_before(cfg.instant, horizon_months))
    seen = src.with_appointment(src.appointment.where(F.col("loaded_at") <= E.reference_time(then)))
    past = patient_features(patient_profile(seen, then), then)
    profile = patient_profile(src, cfg) if profile is None else profile
    current = profile.select("mrn", F.col(f"`{CHURN_12}`").alias("__churn")).distinct()
    labelled = past.join(current, "mrn", "left")
    label = F.when(F.col("__churn").isNull() | (F.col("__churn") == "TRUE"), 1.0).otherwise(0.0)
    return labelled.withColumn("label", label).drop("__churn")


def churn_pipeline(cfg: ReportConfig) -> Pipeline:
    counts = [f"{p}_visit_count" for p, _ in cfg.specialties]
    indexer = StringIndexer(inputCol="payer_class", outputCol="payer_index", handleInvalid="keep")
    encoder = OneHotEncoder(inputCols=["payer_index"], outputCols=["payer_vec"], handleInvalid="keep")
    assembler = VectorAssembler(
        inputCols=[*NUMERIC, "panel", "pcp", *counts, "payer_vec"], outputCol="features", handleInvalid="keep"
    )
    model = LogisticRegression(maxIter=100, regParam=0.01, elasticNetParam=0.0, labelCol="label")
    return Pipeline(stages=[indexer, encoder, assembler, model])


def fit_churn_model(train: DataFrame, cfg: ReportConfig) -> PipelineModel:
    return churn_pipeline(cfg).fit(train)


def holdout_split(df: DataFrame, percent: int = 20) -> tuple[DataFrame, DataFrame]:
    """A split by a hash of the patient key: reproducible and independent of row order."""
    bucket = F.pmod(F.xxhash64("mrn"), F.lit(100))
    return df.where(bucket >= percent), df.where(bucket < percent)


def holdout_auc(src: Sources, cfg: ReportConfig, percent: int = 20) -> float:
    """Area under the ROC curve of the model on patients held out of training."""
    data = training_set(src, cfg)
    train, test = holdout_split(data, percent)
    scored = fit_churn_model(train, cfg).transform(test)
    return BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction").evaluate(scored)


def churn_risk_scores(src: Sources, cfg: ReportConfig) -> DataFrame:
    """Today's patients with their estimated probability of churning within 12 months.

    The profile and the training set are stored: fitting reads its rows many
    times, and each time would otherwise gather and broadcast the lookups again.
    """
    cfg = cfg.resolved()
    spark = src.appointment.sparkSession
    counts = [f"{p}_visit_count" for p, _ in cfg.specialties]
    profile = patient_profile(src, cfg).select(*FEATURE_SOURCES, *counts, F.col(f"`{CHURN_12}`")).distinct()
    profile = publish_table(profile, new_run_dir(spark, "churn-profile"))
    train = publish_table(training_set(src, cfg, profile=profile), new_run_dir(spark, "churn-training"))
    model = fit_churn_model(train, cfg)
    current = patient_features(profile, cfg)
    flags = profile.select("mrn", F.col(f"`{CHURN_12}`").alias(CHURN_12)).distinct()
    scored = model.transform(current).select(
        "mrn", vector_to_array("probability")[1].alias("churn_risk"), (F.col("prediction") == 1.0).alias("predicted_churn")
    )
    return scored.join(flags, "mrn", "left")


def evaluation_set(src: Sources, cfg: ReportConfig, horizon_months: int = 12) -> DataFrame:
    """Features a year before ``cfg``'s instant, the outcome since, and whether the patient is held out of training.

    A patient churned without a completed visit from that earlier instant on
    and without any booking in the current window.  A fifth of the patients,
    chosen by a checksum of the key, is held out.
    """
    cfg = cfg.resolved()
    then = replace(cfg, as_of=months_before(cfg.instant, horizon_months))
    seen = src.with_appointment(src.appointment.where(F.col("loaded_at") <= E.reference_time(then)))
    returned = (F.col("appt_status") == cfg.completed_status) & (F.col("appt_date") >= E.timestamp_literal(then.instant))
    booked = (F.col("appt_status") == cfg.scheduled_status) & (F.col("appt_date") >= E.timestamp_literal(cfg.window_start))
    stayed = src.appointment.where(returned | booked).select("mrn", F.lit(0.0).alias("__stayed")).distinct()
    rows = patient_features(patient_profile(seen, then), then).join(stayed, "mrn", "left")
    held_out = F.crc32("mrn") % 5 == 0
    return rows.select("*", F.coalesce("__stayed", F.lit(1.0)).alias("label"), held_out.alias("held_out")).drop("__stayed")


def held_out_risks(patients: DataFrame, cfg: ReportConfig) -> DataFrame:
    """Label and estimated risk of each held-out patient, from a model that learnt from the others."""
    scored = fit_churn_model(patients.where("not held_out"), cfg).transform(patients.where("held_out"))
    risk = vector_to_array("probability")[1]
    return scored.select("mrn", (F.col("label") == 1).alias("churned"), risk.alias("risk"), "total_visits", (F.col("prediction") == 1).alias("predicted_churn"))


def accuracy_report(risks: DataFrame, train_patients: int) -> DataFrame:
    """One row with the model's accuracy on held-out patients, beside a baseline that takes few visits for high risk.

    The areas under the curve are NULL unless both outcomes occur.
    """
    labelled = risks.select(F.col("churned").cast("double").alias("label"), "risk", (-F.col("total_visits")).alias("baseline"))
    both = labelled.select("label").distinct().count() == 2

    def area(score: str) -> F.Column:
        evaluator = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol=score, numBins=0)
        return F.lit(evaluator.evaluate(labelled) if both else None).cast("double")

    return risks.agg(
        F.lit(train_patients).cast("bigint").alias("train_patients"),
        F.count("*").alias("test_patients"),
        F.count_if("churned").alias("test_churned"),
        area("risk").alias("auc"),
        area("baseline").alias("baseline_auc"),
        F.avg((F.col("churned") == F.col("predicted_churn")).cast("double")).alias("accuracy"),
    )
