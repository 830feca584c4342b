"""Entity resolution for student registrations, to find outstanding debt on a person's older records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    count,
    expr,
    length,
    lower,
    posexplode,
    regexp_replace,
    when,
)

from bursar.functions.money import sum_or_zero
from bursar.ledger import Ledger
from bursar.plans.components import connected_components
from bursar.plans.frames import repartition_for_skew_join
from bursar.plans.workspace import materialize

_MIN_PHONE_DIGITS = 7


def student_identity_clusters(ledger: Ledger) -> DataFrame:
    """Cluster students by shared phone or email, and return each with their cluster's id, size and debt."""
    debts = (
        ledger["dues"]
        .filter("balance > 0")
        .groupBy("student_id")
        .agg(F.sum("balance").alias("debt"))
    )
    members = materialize(
        resolve_identities(ledger["students"]).join(debts, "student_id", "left")
    )
    clusters = members.groupBy("component").agg(
        F.min("student_id").alias("cluster_id"),
        count("*").alias("cluster_size"),
        sum_or_zero("debt").alias("cluster_outstanding"),
    )
    return members.join(
        repartition_for_skew_join(clusters, "component"), "component"
    ).drop("component", "debt")


def resolve_identities(students: DataFrame) -> DataFrame:
    """Return ``student_id, component``, where registrations of the same person share a connected component."""
    components = connected_components(
        materialize(_build_contact_edges(students))
    ).withColumnRenamed("node", "student_id")
    return students.join(components, "student_id", "left").selectExpr(
        "student_id", "coalesce(component, student_id) AS component"
    )


def _build_contact_edges(students: DataFrame) -> DataFrame:
    """Link each student to the lowest student id with the same contact, avoiding all-pairs edges."""
    phone_digits = regexp_replace("phone", "[^0-9]+", "")
    is_valid_phone = (length(phone_digits) >= _MIN_PHONE_DIGITS) & phone_digits.rlike(
        "[1-9]"
    )
    normalized_email = regexp_replace(lower("email"), r"\+[^@]*@", "@")
    contacts = students.select(
        "student_id",
        posexplode(array(when(is_valid_phone, phone_digits), normalized_email)).alias(
            "kind", "contact"
        ),
    ).filter("contact IS NOT NULL")
    shared_contacts = (
        contacts.groupBy("kind", "contact")
        .agg(expr("min(student_id) AS lowest"), expr("count(*) AS holders"))
        .filter("holders > 1")
    )
    return (
        contacts.join(
            repartition_for_skew_join(shared_contacts, "kind", "contact"),
            ["kind", "contact"],
        )
        .filter("student_id != lowest")
        .selectExpr("lowest AS a", "student_id AS b")
    )
