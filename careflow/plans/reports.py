"""Join reports over patients, rooms, staff, diagnoses, medications and visits.

The legacy reports tie a patient to the diagnosis, medication or visit that
carries the same id; the ``*_linked`` reports use the real many-to-many link
tables instead. None of them removes repeats or sorts: every result is a bag
of rows, and repeated ids multiply as joins do.

All joins are single-column equi-joins written in the legacy order. Catalyst
and adaptive execution pick the strategy at run time: a side whose measured
size is under the broadcast threshold is broadcast, anything else is a
sort-merge join whose skewed partitions are split.

Each report has a SQL twin (the ``*_SQL`` constants) over tables registered
under their own names; the tests run it on DuckDB and compare bags.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def patient_diagnosis_links(patients: DataFrame, diagnoses: DataFrame) -> DataFrame:
    """Pairs of a patient row and a diagnosis row with the same id."""
    p, d = patients.alias("p"), diagnoses.alias("d")
    return p.join(d, F.col("p.patient_id") == F.col("d.diagnosis_id")).select(
        F.col("p.patient_id"), F.col("d.diagnosis_id")
    )


PATIENT_DIAGNOSIS_LINKS_SQL = """
SELECT p.patient_id, d.diagnosis_id
FROM patients p JOIN diagnoses d ON p.patient_id = d.diagnosis_id
"""


def patient_medication_links(patients: DataFrame, medications: DataFrame) -> DataFrame:
    """Pairs of a patient row and the medication with the same id."""
    p, m = patients.alias("p"), medications.alias("m")
    return p.join(m, F.col("p.patient_id") == F.col("m.medication_id")).select(
        F.col("p.patient_id"), F.col("m.medication_id")
    )


PATIENT_MEDICATION_LINKS_SQL = """
SELECT p.patient_id, m.medication_id
FROM patients p JOIN medications m ON p.patient_id = m.medication_id
"""


def patient_visit_links(patients: DataFrame, visits: DataFrame) -> DataFrame:
    """Pairs of a patient row and a visit row with the same id, with both ids,
    the surname and the visit facts."""
    p, v = patients.alias("p"), visits.alias("v")
    return p.join(v, F.col("p.patient_id") == F.col("v.visit_id")).select(
        F.col("p.patient_id"), F.col("v.visit_id"), F.col("p.last_name"),
        F.col("v.visit_date"), F.col("v.visit_duration"),
    )


PATIENT_VISIT_LINKS_SQL = """
SELECT p.patient_id, v.visit_id, p.last_name, v.visit_date, v.visit_duration
FROM patients p JOIN visits v ON p.patient_id = v.visit_id
"""


def patient_visit_report(links: DataFrame, patients: DataFrame, visits: DataFrame) -> DataFrame:
    """Names and visit facts for each link row with a known patient.

    A link whose visit is missing keeps NULL visit facts. With the equal-id
    links, an id held by p patients and v visits yields p²·v² rows.
    """
    l, p, v = links.alias("l"), patients.alias("p"), visits.alias("v")
    return (
        l.join(p, F.col("l.patient_id") == F.col("p.patient_id"))
        .join(v, F.col("l.visit_id") == F.col("v.visit_id"), "left")
        .select(F.col("p.first_name"), F.col("p.last_name"), F.col("v.visit_date"), F.col("v.visit_duration"))
    )


PATIENT_VISIT_REPORT_SQL = f"""
WITH links AS ({PATIENT_VISIT_LINKS_SQL})
SELECT p.first_name, p.last_name, v.visit_date, v.visit_duration
FROM links l
JOIN patients p ON l.patient_id = p.patient_id
LEFT JOIN visits v ON l.visit_id = v.visit_id
"""


def patient_visit_report_linked(patient_visits: DataFrame, patients: DataFrame, visits: DataFrame) -> DataFrame:
    """Report rows for every row of the real patient-visit link table.

    Links to no patient give no row; links to no visit keep NULL visit facts.
    """
    l, p, v = patient_visits.alias("l"), patients.alias("p"), visits.alias("v")
    return (
        l.join(p, F.col("l.patient_id") == F.col("p.patient_id"))
        .join(v, F.col("l.visit_id") == F.col("v.visit_id"), "left")
        .select(
            F.col("l.patient_id"), F.col("l.visit_id"), F.col("p.first_name"), F.col("p.last_name"),
            F.col("v.visit_date"), F.col("v.visit_duration"),
        )
    )


PATIENT_VISIT_REPORT_LINKED_SQL = """
SELECT l.patient_id, l.visit_id, p.first_name, p.last_name, v.visit_date, v.visit_duration
FROM patient_visits l
JOIN patients p ON l.patient_id = p.patient_id
LEFT JOIN visits v ON l.visit_id = v.visit_id
"""


def patient_medication_report(
    links: DataFrame, patients: DataFrame, medications: DataFrame, dosage: int | None = 1
) -> DataFrame:
    """Patients on a medication of the given dosage, through ``links``.

    The dosage filter sits after the outer join, so the optimiser turns that
    join into an inner one; a NULL dosage parameter gives no rows.
    """
    l, p, m = links.alias("l"), patients.alias("p"), medications.alias("m")
    return (
        l.join(p, F.col("l.patient_id") == F.col("p.patient_id"))
        .join(m, F.col("l.medication_id") == F.col("m.medication_id"), "left")
        .where(F.col("m.dosage") == F.lit(dosage).cast("int"))
        .select(F.col("p.first_name"), F.col("p.last_name"), F.col("m.medication_name"), F.col("m.dosage"))
    )


def patient_medication_report_sql(dosage: int | None = 1) -> str:
    """SQL twin of :func:`patient_medication_report` over the equal-id links."""
    value = "NULL" if dosage is None else str(int(dosage))
    return f"""
WITH links AS ({PATIENT_MEDICATION_LINKS_SQL})
SELECT p.first_name, p.last_name, m.medication_name, m.dosage
FROM links l
JOIN patients p ON l.patient_id = p.patient_id
LEFT JOIN medications m ON l.medication_id = m.medication_id
WHERE m.dosage = CAST({value} AS INTEGER)
"""


PATIENT_MEDICATION_REPORT_SQL = patient_medication_report_sql(1)


def patient_medication_report_linked(
    patient_medications: DataFrame, patients: DataFrame, medications: DataFrame, dosage: int | None = 1
) -> DataFrame:
    """Patients on a medication of the given dosage through the real link table."""
    l, p, m = patient_medications.alias("l"), patients.alias("p"), medications.alias("m")
    return (
        l.join(p, F.col("l.patient_id") == F.col("p.patient_id"))
        .join(m, F.col("l.medication_id") == F.col("m.medication_id"))
        .where(F.col("m.dosage") == F.lit(dosage).cast("int"))
        .select(
            F.col("l.patient_id"), F.col("l.medication_id"), F.col("p.first_name"), F.col("p.last_name"),
            F.col("m.medication_name"), F.col("m.dosage"),
        )
    )


PATIENT_MEDICATION_REPORT_LINKED_SQL = """
SELECT l.patient_id, l.medication_id, p.first_name, p.last_name, m.medication_name, m.dosage
FROM patient_medications l
JOIN patients p ON l.patient_id = p.patient_id
JOIN medications m ON l.medication_id = m.medication_id
WHERE m.dosage = 1
"""


def patient_diagnosis_report(links: DataFrame, patients: DataFrame, diagnoses: DataFrame) -> DataFrame:
    """Every patient row with its linked diagnoses, or NULL diagnosis facts.

    The legacy right join keeps every patient; each matched link then picks up
    every diagnosis row with its id.
    """
    l, p, d = links.alias("l"), patients.alias("p"), diagnoses.alias("d")
    return (
        l.join(p, F.col("l.patient_id") == F.col("p.patient_id"), "right")
        .join(d, F.col("l.diagnosis_id") == F.col("d.diagnosis_id"), "left")
        .select(F.col("p.last_name"), F.col("p.first_name"), F.col("d.diagnosis_result"), F.col("d.date_of_diagnosis"))
    )


PATIENT_DIAGNOSIS_REPORT_SQL = f"""
WITH links AS ({PATIENT_DIAGNOSIS_LINKS_SQL})
SELECT p.last_name, p.first_name, d.diagnosis_result, d.date_of_diagnosis
FROM links l
RIGHT JOIN patients p ON l.patient_id = p.patient_id
LEFT JOIN diagnoses d ON l.diagnosis_id = d.diagnosis_id
"""


def room_nurse_roster(departments: DataFrame, rooms: DataFrame, nurses: DataFrame) -> DataFrame:
    """The legacy roster: department id matched to room id and to nurse id."""
    d, r, n = departments.alias("d"), rooms.alias("r"), nurses.alias("n")
    return (
        d.join(r, F.col("d.department_id") == F.col("r.room_id"))
        .join(n, F.col("d.department_id") == F.col("n.nurse_id"), "left")
        .select(F.col("r.room_number"), F.col("n.last_name"), F.col("n.first_name"))
    )


ROOM_NURSE_ROSTER_SQL = """
SELECT r.room_number, n.last_name, n.first_name
FROM departments d
JOIN rooms r ON d.department_id = r.room_id
LEFT JOIN nurses n ON d.department_id = n.nurse_id
"""


# About how many rooms, and how many nurses, of one department are paired at a time.
ROSTER_GROUP = 1_000


def _in_groups(rows: DataFrame, key: str, columns: list[str], name: str) -> DataFrame:
    """Rows of each department as arrays called ``name``, of about ``ROSTER_GROUP`` rows each."""
    groups = rows.groupBy("department_id").agg(F.ceil(F.count("*") / ROSTER_GROUP).alias("_groups"))
    return (
        rows.join(groups, "department_id")
        .groupBy("department_id", F.pmod(F.xxhash64(key), F.col("_groups")).alias("_group"))
        .agg(F.collect_list(F.struct(*columns)).alias(name)).drop("_group")
    )


def room_nurse_roster_by_department(departments: DataFrame, rooms: DataFrame, nurses: DataFrame) -> DataFrame:
    """Every room paired with every nurse of its department.

    Rooms whose department is NULL or unknown are dropped by a semi join on
    the unique department key; a department without nurses keeps its rooms
    with NULL nurse columns. The output is a product within each department:
    groups of rooms meet groups of nurses, and these meetings are dealt over
    all tasks before they are written out as pairs. Each nurse in turn gets the
    same rooms in the same order, which columnar files store in little space.
    """
    known = rooms.join(departments, "department_id", "left_semi")
    met = _in_groups(known, "room_id", ["room_id", "room_number"], "_rooms").join(
        _in_groups(nurses, "nurse_id", ["nurse_id", "last_name", "first_name"], "_nurses"), "department_id", "left")
    tasks = int(rooms.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        met.repartition(tasks)
        .select("department_id", "_rooms", F.explode_outer("_nurses").alias("_nurse"))
        .select("department_id", "_nurse", F.explode("_rooms").alias("_room"))
        .select("_room.room_id", "_room.room_number", "department_id", "_nurse.nurse_id", "_nurse.last_name", "_nurse.first_name")
    )


ROOM_NURSE_ROSTER_BY_DEPARTMENT_SQL = """
SELECT r.room_id, r.room_number, r.department_id, n.nurse_id, n.last_name, n.first_name
FROM rooms r
LEFT JOIN nurses n ON r.department_id = n.department_id
WHERE r.department_id IN (SELECT department_id FROM departments)
"""


PATIENT_INFO_SQL = """
SELECT patients.patient_id, patients.last_name, patients.first_name, patients.date_of_birth, patients.gender,
       rooms.room_number, departments.department_name, visits.visit_date, visits.visit_duration
FROM rooms
INNER JOIN patients USING (room_id)
LEFT JOIN departments USING (department_id)
LEFT JOIN visits ON visits.visit_id = patients.patient_id
"""


def nurse_supervisors(nurses: DataFrame) -> DataFrame:
    """Each nurse paired with the nurse who supervises them: one step of the hierarchy.

    Nurses whose supervisor is NULL or no nurse give no row. The child side
    is partitioned by supervisor, so adaptive execution splits the partition
    of a supervisor with very many nurses.
    """
    c, s = nurses.alias("c"), nurses.alias("s")
    return c.join(s, F.col("c.supervisor_id") == F.col("s.nurse_id")).select(
        F.col("c.nurse_id"), F.col("c.last_name"), F.col("c.first_name"), F.col("c.department_id"),
        F.col("s.nurse_id").alias("supervisor_id"), F.col("s.last_name").alias("supervisor_last_name"),
        F.col("s.first_name").alias("supervisor_first_name"),
        F.col("s.department_id").alias("supervisor_department_id"),
    )


NURSE_SUPERVISORS_SQL = """
SELECT c.nurse_id, c.last_name, c.first_name, c.department_id,
       s.nurse_id AS supervisor_id, s.last_name AS supervisor_last_name,
       s.first_name AS supervisor_first_name, s.department_id AS supervisor_department_id
FROM nurses c JOIN nurses s ON c.supervisor_id = s.nurse_id
"""


def visits_by_department(
    patient_visits: DataFrame, patients: DataFrame, rooms: DataFrame, departments: DataFrame, visits: DataFrame
) -> DataFrame:
    """Visits and visit minutes per department, through the real link table.

    Each link row with a known patient and a known visit counts once for the
    department of each of that patient's rows' rooms (joins multiply as in
    the other reports). ``visits`` counts link rows, ``minutes`` adds the
    non-NULL durations. Every department is listed, with zeros when it has
    no visits. Links are reduced to one row per (patient, visit) pair with a
    count before the joins, and visits are summed per (patient, department)
    before the last aggregate, so repeated links and busy patients shrink
    early and the final grouping is over departments only.
    """
    links = (
        patient_visits.where(F.col("patient_id").isNotNull() & F.col("visit_id").isNotNull())
        .groupBy("patient_id", "visit_id").agg(F.count(F.lit(1)).alias("_links"))
    )
    per_visit = visits.groupBy("visit_id").agg(
        F.count(F.lit(1)).alias("_rows"), F.sum("visit_duration").alias("_minutes")
    )
    home = (
        patients.select("patient_id", "room_id").join(rooms.select("room_id", "department_id"), "room_id")
        .where(F.col("department_id").isNotNull())
        .groupBy("patient_id", "department_id").agg(F.count(F.lit(1)).alias("_homes"))
    )
    per_patient = (
        links.join(per_visit, "visit_id")
        .groupBy("patient_id")
        .agg(F.sum(F.col("_links") * F.col("_rows")).alias("_visits"),
             F.sum(F.col("_links") * F.col("_minutes")).alias("_minutes"))
    )
    per_department = (
        per_patient.join(home, "patient_id")
        .groupBy("department_id")
        .agg(F.sum(F.col("_visits") * F.col("_homes")).alias("visits"),
             F.sum(F.col("_minutes") * F.col("_homes")).alias("minutes"))
    )
    return departments.select("department_id", "department_name").join(per_department, "department_id", "left").select(
        "department_id", "department_name",
        F.coalesce("visits", F.lit(0)).cast("long").alias("visits"),
        F.coalesce("minutes", F.lit(0)).cast("long").alias("minutes"),
    )


VISITS_BY_DEPARTMENT_SQL = """
WITH hits AS (
  SELECT r.department_id, v.visit_duration
  FROM patient_visits l
  JOIN patients p ON l.patient_id = p.patient_id
  JOIN rooms r ON p.room_id = r.room_id
  JOIN visits v ON l.visit_id = v.visit_id
)
SELECT d.department_id, d.department_name,
       CAST(COUNT(h.department_id) AS BIGINT) AS visits,
       CAST(COALESCE(SUM(h.visit_duration), 0) AS BIGINT) AS minutes
FROM departments d LEFT JOIN hits h ON d.department_id = h.department_id
GROUP BY d.department_id, d.department_name
"""
