"""A visit history without identities, to share outside the group."""

from __future__ import annotations

import hmac

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from attendlens.functions.sql import month_start

ATTRIBUTES = ("age_band", "sex", "home_location")
OTHER = "other"


def research_extract(appts: DataFrame, patients: DataFrame, secret: bytes, min_patients: int = 11) -> DataFrame:
    """Visits by month and status, with a code for each patient and coarse attributes.

    A patient has an attribute if all registration records agree on it.
    Attributes that fewer than ``min_patients`` patients share in combination
    become ``other``; if too few patients are left under that, their visits
    are withheld.

    Codes are keyed hashes of the patient id: whoever has ``secret`` can make
    them again, so keep it. It travels with the function, not in the query
    plan, which logs show.
    """
    if len(secret) < 16:
        raise ValueError("the secret must have at least 16 bytes")

    @F.pandas_udf("string")
    def code(ids: pd.Series) -> pd.Series:
        return ids.map(lambda i: hmac.digest(secret, str(i).encode(), "sha256").hex())

    visits = appts.filter("patient_id IS NOT NULL").selectExpr(
        "appointment_id", "patient_id", f"{month_start('scheduled_for')} AS visit_month", "canonical_status"
    ).distinct()
    agreed = patients.groupBy("patient_id").agg(
        *[F.expr(f"if(count({a}) = count(1) AND min({a}) = max({a}), min({a}), NULL) AS {a}") for a in ATTRIBUTES]
    )
    people = visits.select("patient_id").distinct().join(agreed, "patient_id", "left")
    shared = people.groupBy(*[F.col(a).alias(f"shared_{a}") for a in ATTRIBUTES]).agg(F.count(F.lit(1)).alias("held_by"))
    is_rare = F.col("held_by") < min_patients
    rare = shared.filter(is_rare).agg(F.sum("held_by").alias("rare_held_by"))
    groups = shared.crossJoin(rare).filter(~is_rare | (F.col("rare_held_by") >= min_patients))
    coded = people.join(groups, [F.col(a).eqNullSafe(F.col(f"shared_{a}")) for a in ATTRIBUTES]).select(
        "patient_id",
        code("patient_id").alias("patient_code"),
        *[F.when(is_rare, OTHER).otherwise(F.col(a)).alias(a) for a in ATTRIBUTES],
    )
    return visits.join(coded, "patient_id").select("patient_code", *ATTRIBUTES, "visit_month", "canonical_status")
