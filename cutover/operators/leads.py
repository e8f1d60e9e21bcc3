"""Lead quality of CRM deals: contact classification and a 0-100 score.

Everything is one projection of built-in expressions, so it stays inside
whole-stage code generation and needs no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cutover.functions import contact as C

# Points per component of the lead score.
POINTS_ORG = 15
POINTS_CONTACT = 15
POINTS_EMAIL = {"corporate": 40, "personal": 20}
POINTS_NO_EMAIL_VALID_PHONE = 15
POINTS_PHONE = 10
POINTS_ACTIVITY = 10
POINTS_TITLE = 10


def email_class(deals: DataFrame) -> DataFrame:
    return deals.select(
        F.col("pipedrive_id").alias("id"),
        "person_email",
        C.email_type("person_email").alias("email_type"),
    )


def phone_valid(deals: DataFrame) -> DataFrame:
    return deals.select(
        F.col("pipedrive_id").alias("id"),
        "person_phone",
        C.phone_valid("person_phone").alias("phone_valid"),
    )


def _points(cond, points: int):
    return F.when(cond, F.lit(points)).otherwise(F.lit(0))


def lead_quality_score(deals: DataFrame) -> DataFrame:
    """Score each deal; keeps the contact fields, both classifications and each component."""
    notes_count = C.json_array_size("notes").cast("int")
    base = deals.select(
        F.col("pipedrive_id").alias("id"),
        "title",
        "org_name",
        "person_name",
        "person_email",
        "person_phone",
        "status",
        "stage_name",
        F.col("activities_count").cast("int").alias("activities_count"),
        notes_count.alias("notes_count"),
        C.email_type("person_email").alias("email_type"),
        C.phone_valid("person_phone").alias("phone_valid"),
    )
    email_pts = (
        F.when(F.col("email_type") == "corporate", F.lit(POINTS_EMAIL["corporate"]))
        .when(F.col("email_type") == "personal", F.lit(POINTS_EMAIL["personal"]))
        .when(F.col("phone_valid"), F.lit(POINTS_NO_EMAIL_VALID_PHONE))
        .otherwise(F.lit(0))
    )
    scored = base.select(
        *[F.col(c) for c in base.columns if c not in ("email_type", "phone_valid")],
        _points(F.col("org_name").isNotNull() & (F.col("org_name") != ""), POINTS_ORG).alias("pts_empresa"),
        _points(F.col("person_name").isNotNull() & (F.col("person_name") != ""), POINTS_CONTACT).alias(
            "pts_contato"
        ),
        email_pts.alias("pts_email"),
        _points(F.col("phone_valid"), POINTS_PHONE).alias("pts_telefone"),
        _points(
            (F.coalesce(F.col("activities_count"), F.lit(0)) > 0) | (F.col("notes_count") > 0), POINTS_ACTIVITY
        ).alias("pts_atividade"),
        _points(C.title_is_real("title"), POINTS_TITLE).alias("pts_titulo"),
        "email_type",
        "phone_valid",
    )
    parts = ["pts_empresa", "pts_contato", "pts_email", "pts_telefone", "pts_atividade", "pts_titulo"]
    total = sum((F.col(p) for p in parts[1:]), F.col(parts[0]))
    ordered = [
        "id", "title", "org_name", "person_name", "person_email", "person_phone", "status", "stage_name",
        "activities_count", "notes_count", *parts,
    ]
    return scored.select(
        *[F.col(c).cast("int") if c.startswith("pts_") else F.col(c) for c in ordered],
        total.cast("int").alias("lqs"),
        "email_type",
        "phone_valid",
    )
