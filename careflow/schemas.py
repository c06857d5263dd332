"""Declared schemas and constraints of the clinical tables.

Keys and references are 64-bit integers, counts and minutes are 32-bit
integers, and texts are strings kept byte for byte. ISO dates held in text
are never parsed. The constraint lists below are what the integrity jobs
check, because Parquet tables do not enforce keys or references.
"""

from __future__ import annotations

from pyspark.sql import types as T

L, I, S = T.LongType(), T.IntegerType(), T.StringType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


DEPARTMENTS = _schema(("department_id", L), ("department_name", S))
ROOMS = _schema(("room_id", L), ("room_number", I), ("department_id", L))
PATIENTS = _schema(
    ("patient_id", L), ("last_name", S), ("first_name", S),
    ("date_of_birth", S), ("gender", S), ("room_id", L),
)
NURSES = _schema(
    ("nurse_id", L), ("last_name", S), ("first_name", S),
    ("department_id", L), ("supervisor_id", L),
)
DIAGNOSES = _schema(("diagnosis_id", L), ("date_of_diagnosis", S), ("diagnosis_result", S))
MEDICATIONS = _schema(("medication_id", L), ("medication_name", S), ("dosage", I))
VISITS = _schema(("visit_id", L), ("visit_date", S), ("visit_duration", I))

PATIENT_VISITS = _schema(("patient_id", L), ("visit_id", L))
PATIENT_MEDICATIONS = _schema(("patient_id", L), ("medication_id", L))

DOSAGE_UPDATES = _schema(
    ("seq", L), ("ts", T.TimestampNTZType()), ("medication_id", L), ("dosage", I),
)
DOSAGE_REQUESTS = _schema(
    ("seq", L), ("ts", T.TimestampNTZType()), ("medication_id", L), ("amount", I),
)

NEW_VISITS = _schema(("patient_id", L), ("visit_date", T.DateType()), ("visit_duration", I))
MEDICATION_CHANGES = _schema(
    ("source", S), ("seq", L), ("medication_id", L), ("name", S), ("dosage_before", I), ("dosage_after", I),
    ("change_time", T.TimestampNTZType()),
)

# The seven base tables, in the order the legacy schema declares them.
BASE_TABLES: dict[str, T.StructType] = {
    "patients": PATIENTS,
    "rooms": ROOMS,
    "departments": DEPARTMENTS,
    "nurses": NURSES,
    "diagnoses": DIAGNOSES,
    "medications": MEDICATIONS,
    "visits": VISITS,
}

LINK_TABLES: dict[str, T.StructType] = {
    "patient_visits": PATIENT_VISITS,
    "patient_medications": PATIENT_MEDICATIONS,
}

FEED_TABLES: dict[str, T.StructType] = {
    "dosage_updates": DOSAGE_UPDATES,
    "dosage_requests": DOSAGE_REQUESTS,
}

# Every table of the clinical namespace that is read from storage.
NAMESPACE_TABLES: dict[str, T.StructType] = {
    "departments": DEPARTMENTS,
    "rooms": ROOMS,
    "patients": PATIENTS,
    "nurses": NURSES,
    "diagnoses": DIAGNOSES,
    "medications": MEDICATIONS,
    "visits": VISITS,
    **LINK_TABLES,
    **FEED_TABLES,
}

# Primary key of each base table: its first column.
PRIMARY_KEYS: dict[str, str] = {name: schema.fieldNames()[0] for name, schema in BASE_TABLES.items()}

# Declared NOT NULL columns: every primary key plus three required references.
REQUIRED_COLUMNS: list[tuple[str, str]] = [
    ("departments", "department_id"),
    ("rooms", "room_id"),
    ("rooms", "department_id"),
    ("patients", "patient_id"),
    ("patients", "room_id"),
    ("nurses", "nurse_id"),
    ("nurses", "department_id"),
    ("diagnoses", "diagnosis_id"),
    ("medications", "medication_id"),
    ("visits", "visit_id"),
]

# Declared foreign keys: (child table, column, parent table, parent column).
FOREIGN_KEYS: list[tuple[str, str, str, str]] = [
    ("patients", "room_id", "rooms", "room_id"),
    ("rooms", "department_id", "departments", "department_id"),
    ("nurses", "department_id", "departments", "department_id"),
]

# References held by the two link tables.
LINK_REFERENCES: list[tuple[str, str, str, str]] = [
    ("patient_visits", "patient_id", "patients", "patient_id"),
    ("patient_visits", "visit_id", "visits", "visit_id"),
    ("patient_medications", "patient_id", "patients", "patient_id"),
    ("patient_medications", "medication_id", "medications", "medication_id"),
]

# Column names of the visits table under the client object model.
CLIENT_VISIT_COLUMNS: dict[str, str] = {
    "visit_id": "visit_id",
    "date_of_visit": "visit_date",
    "duration_of_visit": "visit_duration",
}
