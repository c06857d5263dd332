"""What is known of each patient: the complete record in one row, and when they come back."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from careflow.operators.replay import stock_on_mornings


def _entries(rows: DataFrame, name: str, fields: list[str]) -> DataFrame:
    """The distinct entries of each patient as one sorted list."""
    return rows.groupBy("patient_id").agg(F.sort_array(F.collect_set(F.struct(*fields))).alias(name))


def _linked(links: DataFrame, rows: DataFrame, key: str) -> DataFrame:
    """Linked rows by patient; a link to a missing row keeps its id. Repeated links are dropped before they meet rows."""
    return links.where(F.col("patient_id").isNotNull() & F.col(key).isNotNull()).distinct().join(rows.distinct(), key, "left")


def patient_records(
    patients: DataFrame, rooms: DataFrame, departments: DataFrame, patient_visits: DataFrame, visits: DataFrame,
    patient_medications: DataFrame, medications: DataFrame, diagnoses: DataFrame,
) -> DataFrame:
    """One row per patient id, with lists of personal details, visits, medications and diagnoses.

    Diagnoses belong to the patient of the same id, as the legacy system links
    them. Lists hold each distinct entry once, sorted by their fields with NULL
    first; a list without entries is empty.
    """
    placed = patients.join(rooms, "room_id", "left").join(departments, "department_id", "left")
    records = _entries(placed, "details", [
        "last_name", "first_name", "date_of_birth", "gender", "room_id", "room_number", "department_name"])
    lists = {
        "visits": _entries(_linked(patient_visits, visits, "visit_id"), "visits", ["visit_date", "visit_id", "visit_duration"]),
        "medications": _entries(
            _linked(patient_medications, medications, "medication_id"), "medications",
            ["medication_id", "medication_name", "dosage"]),
        "diagnoses": _entries(
            diagnoses.withColumnRenamed("diagnosis_id", "patient_id"), "diagnoses", ["date_of_diagnosis", "diagnosis_result"]),
    }
    for name, entries in lists.items():
        empty = F.array().cast(entries.schema[name].dataType)
        records = records.join(entries, "patient_id", "left").withColumn(name, F.coalesce(name, empty))
    return records.select("patient_id", "details", *lists)


def visit_day(text: Column) -> Column:
    """The day that a text names as YYYY-MM-DD, YYYY/MM/DD, YYYYMMDD or DD.MM.YYYY; NULL if it names no real day."""
    iso = F.regexp_replace(F.trim(text), r"^(\d{4})([-/]?)(\d{2})\2(\d{2})\z", "$1-$3-$4")
    iso = F.regexp_replace(iso, r"^(\d{2})\.(\d{2})\.(\d{4})\z", "$3-$2-$1")
    return F.when(iso.rlike(r"^(?!0000)\d{4}-\d{2}-\d{2}\z"), iso.try_cast("date"))


def visit_days(patient_visits: DataFrame, visits: DataFrame) -> DataFrame:
    """The distinct days on which each patient visits."""
    dated = visits.select("visit_id", visit_day(F.col("visit_date")).alias("visit_day")).where("visit_day IS NOT NULL").distinct()
    return (
        patient_visits.where("patient_id IS NOT NULL").distinct().join(dated, "visit_id")
        .select("patient_id", "visit_day").distinct())


def patient_return_visits(patient_visits: DataFrame, visits: DataFrame, days: int = 30) -> DataFrame:
    """Each patient's distinct visit days with the visit day before, and whether it lies at most ``days`` back.

    Days are made distinct before the window, so a patient's part of it is no
    longer than the calendar.
    """
    previous = F.lag("visit_day").over(Window.partitionBy("patient_id").orderBy("visit_day"))
    return visit_days(patient_visits, visits).withColumn("previous_day", previous).withColumn(
        "days_since", F.date_diff("visit_day", "previous_day")
    ).withColumn("is_return", F.coalesce(F.col("days_since") <= days, F.lit(False)))


def stock_at_visits(days: DataFrame, patient_medications: DataFrame, events: DataFrame) -> DataFrame:
    """The stock of each of a patient's medications on the morning of each of their visit days.

    Medications without stock events, so unknown ones, give no row.
    """
    links = patient_medications.where("patient_id IS NOT NULL AND medication_id IS NOT NULL").distinct()
    wanted = days.join(links, "patient_id")
    stock = stock_on_mornings(events, wanted.select("medication_id", F.col("visit_day").alias("day")))
    return wanted.join(stock.withColumnRenamed("day", "visit_day"), ["medication_id", "visit_day"]).select(
        "patient_id", "visit_day", "medication_id", "stock")


PATIENT_RETURN_VISITS_SQL = r"""
WITH texts AS (SELECT visit_id, trim(visit_date, ' ') AS t FROM visits),
dated AS (
  SELECT visit_id, TRY_CAST(CASE
    WHEN regexp_full_match(t, '\d{4}-\d{2}-\d{2}') THEN t
    WHEN regexp_full_match(t, '\d{4}/\d{2}/\d{2}') THEN replace(t, '/', '-')
    WHEN regexp_full_match(t, '\d{8}') THEN t[1:4] || '-' || t[5:6] || '-' || t[7:8]
    WHEN regexp_full_match(t, '\d{2}\.\d{2}\.\d{4}') THEN t[7:10] || '-' || t[4:5] || '-' || t[1:2]
  END AS DATE) AS visit_day FROM texts
),
visited AS (
  SELECT DISTINCT patient_id, visit_day FROM patient_visits JOIN dated USING (visit_id)
  WHERE patient_id IS NOT NULL AND visit_day IS NOT NULL
),
ordered AS (
  SELECT *, lag(visit_day) OVER (PARTITION BY patient_id ORDER BY visit_day) AS previous_day FROM visited
)
SELECT patient_id, visit_day, previous_day, CAST(visit_day - previous_day AS INTEGER) AS days_since,
       coalesce(visit_day - previous_day <= 30, false) AS is_return
FROM ordered
"""
