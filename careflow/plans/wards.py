"""Reports on clean data: one overview for each ward, and diagnoses that may leave the hospital."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from careflow.plans.records import visit_day


def ward_overview(kept: Mapping[str, DataFrame], patient_visits: DataFrame, patient_medications: DataFrame, stock: DataFrame) -> DataFrame:
    """Rooms, nurses, patients, visits and lacking medications of each department.

    ``kept`` holds the repaired base tables, by name, and ``stock`` the
    ``dosage`` that is left of each medication. A link counts once, and only
    between known rows. A visit counts once in each ward of its patients;
    ``lacking`` counts the links to medications whose stock is NULL, 0 or below.
    """
    wards = kept["patients"].join(kept["rooms"], "room_id").select("patient_id", "department_id")
    visits = (
        patient_visits.distinct().join(wards, "patient_id").select("department_id", "visit_id").distinct()
        .join(kept["visits"], "visit_id"))
    lacking = (
        patient_medications.distinct().join(stock.where("coalesce(dosage, 0) <= 0"), "medication_id").join(wards, "patient_id"))
    counted = [
        (kept["rooms"], [F.count("*").alias("rooms")]),
        (kept["nurses"], [F.count("*").alias("nurses")]),
        (wards, [F.count("*").alias("patients")]),
        (visits, [F.count("*").alias("visits"), F.sum("visit_duration").alias("visit_minutes")]),
        (lacking, [F.count("*").alias("lacking")]),
    ]
    overview = kept["departments"].select("department_id", "department_name")
    for rows, numbers in counted:
        overview = overview.join(rows.groupBy("department_id").agg(*numbers), "department_id", "left")
    return overview.fillna(0, overview.columns[2:])


def _cleaned(text: str) -> Column:
    return F.lower(F.trim(F.col(text)))


def research_release(patients: DataFrame, rooms: DataFrame, diagnoses: DataFrame, k: int = 5) -> DataFrame:
    """Diagnoses with birth years, gender and department only, each combination of which at least ``k`` patients share.

    Patients whose birth year, gender and department are too rare are grouped
    by decade, then without any birth year, and withheld if they are still too
    few. Only the counts of the distinct combinations decide this. A diagnosis
    that fewer than ``k`` released patients have becomes NULL.
    """
    cell = ["year", "gender", "department_id"]
    people = patients.join(rooms.select("room_id", "department_id"), "room_id").select(
        "patient_id", F.year(visit_day(F.col("date_of_birth"))).alias("year"), _cleaned("gender").alias("gender"), "department_id")
    decade = F.col("year") - F.col("year") % 10

    def left(condition: str, *group: str | Column) -> Column:
        return F.sum(F.expr(f"CASE WHEN {condition} THEN people ELSE 0 END")).over(Window.partitionBy(*group))

    cells = (
        people.groupBy(*cell).agg(F.count("*").alias("people"))
        .withColumn("in_decade", left(f"people < {k}", decade, "gender", "department_id"))
        .withColumn("in_ward", left(f"people < {k} AND in_decade < {k}", "gender", "department_id"))
        .where(F.greatest("people", "in_decade", "in_ward") >= k)
        .select(
            *[F.col(c).alias(f"_{c}") for c in cell],
            F.when(F.col("people") >= k, F.col("year")).when(F.col("in_decade") >= k, decade).alias("born_from"),
            F.when(F.col("people") >= k, F.col("year")).when(F.col("in_decade") >= k, decade + 9).alias("born_to")))
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in cell]
    released = people.join(cells, same).join(
        diagnoses.select(F.col("diagnosis_id").alias("patient_id"), _cleaned("diagnosis_result").alias("found")), "patient_id", "left")
    common = released.groupBy("found").count().where(F.col("count") >= k).select("found", F.col("found").alias("diagnosis"))
    return released.join(common, "found", "left").select("born_from", "born_to", "gender", "department_id", "diagnosis")
