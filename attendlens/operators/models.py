"""Learned models over the appointment fact and the review history (Spark ML).

Features are built with DataFrame expressions and aggregations; training and
scoring run as Spark ML pipelines, so both scale with the cluster. Patient
history is aggregated per patient and month before it meets the slots, so
the walk-in placeholder record (a very large "patient") is one row per
month, never one task holding all of its slots.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from attendlens.functions.expressions import hours_between, month_start
from attendlens.session import workspace

RISK_TRAIN_BEFORE = dt.datetime(2024, 12, 1)
RISK_SCORE_UNTIL = dt.datetime(2025, 1, 1)
REVIEW_TRAIN_BEFORE = dt.datetime(2024, 7, 1)
#: Slots whose features one training task holds in memory, about 50 MB.
SLOTS_PER_TASK = 250_000
SUGGESTED_STATUSES = ("attended", "no_show", "rescheduled", "cancelled_patient", "cancelled_clinic")


def _categorical_stages(columns: list[str]) -> tuple[list, list[str]]:
    indices, vectors = [f"{c}_idx" for c in columns], [f"{c}_vec" for c in columns]
    indexer = StringIndexer(inputCols=columns, outputCols=indices, handleInvalid="keep", stringOrderType="alphabetAsc")
    return [indexer, OneHotEncoder(inputCols=indices, outputCols=vectors, handleInvalid="keep")], vectors


def _written(df: DataFrame, name: str) -> DataFrame:
    """``df`` as a table in the shared working folder, since training reads it many times."""
    path = workspace(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _text(c: str) -> F.Column:
    return F.coalesce(F.lower(F.trim(F.col(c))), F.lit("unknown")).alias(c)


def patient_history(fact: DataFrame) -> DataFrame:
    """Per patient and month: intended visits and true no-shows up to the month before.

    Slots are counted per (patient, month) first; the running totals then run
    over at most one row per calendar month of each patient.
    """
    monthly = fact.filter("is_intended_visit").groupBy("patient_id", "appointment_month").agg(
        F.count(F.lit(1)).alias("_intended"),
        F.count_if("is_true_no_show").alias("_no_shows"),
    )
    w = Window.partitionBy("patient_id").orderBy("appointment_month").rowsBetween(Window.unboundedPreceding, -1)
    return monthly.select(
        "patient_id",
        F.add_months(F.col("appointment_month").cast("date"), 1).cast(T.TimestampNTZType()).alias("_next_month"),
        F.sum("_intended").over(w).alias("_prior_intended_excl"),
        F.sum("_no_shows").over(w).alias("_prior_no_shows_excl"),
        "_intended",
        "_no_shows",
    ).select(
        "patient_id",
        F.col("_next_month").alias("history_month"),
        (F.coalesce("_prior_intended_excl", F.lit(0)) + F.col("_intended")).alias("prior_intended"),
        (F.coalesce("_prior_no_shows_excl", F.lit(0)) + F.col("_no_shows")).alias("prior_no_shows"),
    )


def _as_of_month_join(slots: DataFrame, history: DataFrame) -> DataFrame:
    """Attach the latest history row whose month is at or before the booking month."""
    # The months holding history are few per patient; spread each history row
    # over the months until the next one, then equi-join on (patient, month).
    w = Window.partitionBy("patient_id").orderBy("history_month")
    spans = history.withColumn("_until", F.lead("history_month").over(w)).withColumn(
        "_months",
        F.sequence(
            F.col("history_month").cast("date"),
            F.greatest(
                F.col("history_month").cast("date"),
                F.coalesce(F.add_months(F.col("_until").cast("date"), -1), F.lit(RISK_SCORE_UNTIL.date())),
            ),
            F.expr("INTERVAL 1 MONTH"),
        ),
    )
    expanded = spans.select(
        "patient_id", F.explode("_months").alias("_month"), "prior_intended", "prior_no_shows"
    ).select(
        "patient_id",
        F.col("_month").cast(T.TimestampNTZType()).alias("booking_month"),
        "prior_intended",
        "prior_no_shows",
    )
    return slots.join(expanded, ["patient_id", "booking_month"], "left").fillna(
        0, subset=["prior_intended", "prior_no_shows"]
    )


def no_show_features(fact: DataFrame) -> DataFrame:
    """Booking-time features of every intended slot, with its label."""
    intended = fact.filter("is_intended_visit")
    slots = intended.select(
        "appointment_id",
        "patient_id",
        "scheduled_for",
        F.coalesce(month_start("booked_at"), F.col("appointment_month")).alias("booking_month"),
        F.coalesce(hours_between("booked_at", "scheduled_for") / 24.0, F.lit(-1.0)).alias("lead_days"),
        F.col("booked_at").isNull().cast("double").alias("lead_unknown"),
        F.col("hour_of_day").cast("string").alias("hour_of_day"),
        F.col("day_of_week").cast("string").alias("day_of_week"),
        _text("appointment_type"),
        _text("location"),
        _text("age_band"),
        _text("sex"),
        _text("insurance_plan"),
        _text("specialty"),
        F.col("is_true_no_show").cast("double").alias("label"),
    )
    with_history = _as_of_month_join(slots, patient_history(fact))
    return with_history.withColumns(
        {
            "log_lead_days": F.log1p(F.greatest(F.col("lead_days"), F.lit(0.0))),
            "prior_rate": (F.col("prior_no_shows") + F.lit(0.2)) / (F.col("prior_intended") + F.lit(1.0)),
            "log_prior_intended": F.log1p(F.col("prior_intended").cast("double")),
        }
    )


def _dealt_for_training(rows: DataFrame, per_task: int = SLOTS_PER_TASK) -> DataFrame:
    """``rows`` in as many parts as they need.

    Training keeps every part in memory as vectors, many times the size of the file that it was read from.
    """
    parts = -(-rows.count() // per_task)
    return rows if parts <= rows.rdd.getNumPartitions() else rows.repartition(parts)


def no_show_risk(fact: DataFrame) -> DataFrame:
    """Train on slots before December 2024 and score December's intended slots."""
    features = _written(no_show_features(fact), "no_show_features")
    categorical = ["hour_of_day", "day_of_week", "appointment_type", "location", "age_band", "sex", "insurance_plan", "specialty"]
    stages, vectors = _categorical_stages(categorical)
    assembler = VectorAssembler(
        inputCols=[*vectors, "log_lead_days", "lead_unknown", "prior_rate", "log_prior_intended"],
        outputCol="features",
    )
    model = Pipeline(
        stages=[*stages, assembler, LogisticRegression(maxIter=100, regParam=0.001, elasticNetParam=0.0)]
    )
    train = features.filter(F.col("scheduled_for") < F.lit(RISK_TRAIN_BEFORE).cast(T.TimestampNTZType()))
    score = features.filter(
        (F.col("scheduled_for") >= F.lit(RISK_TRAIN_BEFORE).cast(T.TimestampNTZType()))
        & (F.col("scheduled_for") < F.lit(RISK_SCORE_UNTIL).cast(T.TimestampNTZType()))
    )
    fitted = model.fit(_dealt_for_training(train))
    return fitted.transform(score).select(
        "appointment_id", vector_to_array("probability")[1].alias("no_show_probability")
    )


def review_outcome_suggestions(reviews: DataFrame, queue: DataFrame) -> DataFrame:
    """Suggest a status for queued slots decided after the training cut-off.

    ``reviews`` is the queue joined to its chosen decisions; training uses the
    decisions confirmed before 1 July 2024, prediction the later ones. Only
    queue columns are features.
    """
    feature_cols = [
        "dq_reason",
        "billing_hint",
        "raw_status",
        "canonical_status",
        "appointment_type",
        "location",
    ]
    flags = [
        "has_office_visit_charge",
        "has_no_show_fee",
        "has_late_cancel_fee",
        "has_rescheduled_status",
        "has_rescheduled_to_link",
        "is_broken_chain",
        "is_chain_validated",
    ]
    decided = reviews.select("appointment_id", "confirmed_status", "confirmed_at").distinct()
    rows = queue.drop("confirmed_status", "confirmed_by", "confirmed_at").join(decided, "appointment_id", "inner").select(
        "appointment_id",
        "confirmed_status",
        "confirmed_at",
        *[_text(c) for c in feature_cols],
        *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in flags],
        F.coalesce(F.col("total_billed").cast("double"), F.lit(0.0)).alias("total_billed"),
        F.col("rescheduled_from_id").isNotNull().cast("double").alias("has_back_link"),
        F.col("cancel_reason").isNotNull().cast("double").alias("has_cancel_reason"),
    )
    rows = _written(rows, "review_features")
    cut = F.lit(REVIEW_TRAIN_BEFORE).cast(T.TimestampNTZType())
    train = rows.filter((F.col("confirmed_at") < cut) & F.col("confirmed_status").isin(*SUGGESTED_STATUSES))
    predict = rows.filter(F.col("confirmed_at") >= cut)
    labeller = StringIndexer(inputCol="confirmed_status", outputCol="label", stringOrderType="alphabetAsc").fit(train)
    labels = labeller.labelsArray[0]
    stages, vectors = _categorical_stages(feature_cols)
    assembler = VectorAssembler(
        inputCols=[*vectors, *flags, "total_billed", "has_back_link", "has_cancel_reason"], outputCol="features"
    )
    forest = RandomForestClassifier(numTrees=60, maxDepth=8, seed=17)
    fitted = Pipeline(stages=[*stages, assembler, forest]).fit(labeller.transform(train))
    probs = vector_to_array("probability")
    label_array = F.array(*[F.lit(x) for x in labels])
    best = F.array_position(probs, F.array_max(probs))
    return fitted.transform(predict).select(
        "appointment_id",
        F.element_at(label_array, best.cast("int")).alias("suggested_status"),
        F.array_max(probs).alias("confidence"),
    )


def quarter_start(ts: str) -> F.Column:
    month = F.month(ts)
    first_month = ((month - 1) / 3).cast("int") * 3 + 1
    return F.make_timestamp_ntz(F.year(ts), first_month, F.lit(1), F.lit(0), F.lit(0), F.lit(0))


def engagement_forecast(fact: DataFrame, train_quarter: dt.datetime, score_quarter: dt.datetime) -> DataFrame:
    """Forecast each patient's true no-shows in the quarter starting ``score_quarter``.

    Per patient and quarter, counts of all previous quarters are features and
    the quarter's true no-shows the label; a Poisson regression learns the
    mapping on the quarter starting ``train_quarter`` and forecasts the next.
    One row per patient with history before the scored quarter.
    """
    slots = fact.dropDuplicates(["appointment_id"]).filter(F.col("patient_id").isNotNull())
    quarterly = slots.groupBy("patient_id", quarter_start("scheduled_for").alias("quarter")).agg(
        F.count(F.lit(1)).alias("slots"),
        F.count_if("is_intended_visit").alias("intended"),
        F.count_if("is_true_no_show").alias("no_shows"),
        F.count_if(F.col("final_status").startswith("cancelled")).alias("cancellations"),
    )
    quarterly = _written(quarterly, "patient_quarters")

    def snapshot(cut: dt.datetime) -> DataFrame:
        c = F.lit(cut).cast(T.TimestampNTZType())
        history = quarterly.filter(F.col("quarter") < c).groupBy("patient_id").agg(
            F.sum("slots").alias("h_slots"),
            F.sum("intended").alias("h_intended"),
            F.sum("no_shows").alias("h_no_shows"),
            F.sum("cancellations").alias("h_cancellations"),
            F.sum(F.when(F.col("quarter") >= F.add_months(c.cast("date"), -3).cast(T.TimestampNTZType()), F.col("no_shows")).otherwise(0)).alias("h_last_no_shows"),
        )
        target = quarterly.filter(F.col("quarter") == c).select(
            "patient_id", F.col("no_shows").cast("double").alias("label"), F.col("intended").alias("next_intended")
        )
        return history.join(target, "patient_id", "left").fillna(0, subset=["label", "next_intended"])

    numeric = ["log_slots", "log_intended", "log_no_shows", "no_show_rate", "log_last_no_shows", "cancel_rate"]

    def shaped(df: DataFrame) -> DataFrame:
        # Log and rate features keep the log-link model stable for patients
        # with very long histories (such as the walk-in placeholder record).
        return df.withColumns(
            {
                "log_slots": F.log1p(F.col("h_slots").cast("double")),
                "log_intended": F.log1p(F.col("h_intended").cast("double")),
                "log_no_shows": F.log1p(F.col("h_no_shows").cast("double")),
                "no_show_rate": (F.col("h_no_shows") + F.lit(0.2)) / (F.col("h_intended") + F.lit(1.0)),
                "log_last_no_shows": F.log1p(F.col("h_last_no_shows").cast("double")),
                "cancel_rate": F.col("h_cancellations") / (F.col("h_slots") + F.lit(1.0)),
            }
        )

    assembler = VectorAssembler(inputCols=numeric, outputCol="features")
    glm = GeneralizedLinearRegression(family="poisson", link="log", maxIter=50, regParam=0.01)
    fitted = Pipeline(stages=[assembler, glm]).fit(shaped(snapshot(train_quarter)))
    scored = fitted.transform(shaped(snapshot(score_quarter)))
    return scored.select(
        "patient_id",
        F.col("h_intended").cast(T.LongType()).alias("prior_intended_visits"),
        F.col("h_no_shows").cast(T.LongType()).alias("prior_true_no_shows"),
        F.col("prediction").alias("forecast_no_shows"),
        F.when(F.col("prediction") >= 1.0, "high_risk")
        .when(F.col("prediction") >= 0.4, "medium_risk")
        .when(F.col("prediction") >= 0.1, "low_risk")
        .otherwise("minimal_risk")
        .alias("forecast_tier"),
        F.col("label").cast(T.LongType()).alias("actual_no_shows"),
    )
