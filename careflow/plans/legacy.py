"""The legacy clinical script, end to end, as one job over a folder of tables.

Steps, in the order the script means them (data is loaded before anything
is derived from it): create the namespace and tables, load the base tables
without key checks, build the derived snapshots, register the patient view,
take the mean table size, walk the supervisor hierarchy, register and call
the visit-count function, generate test visits, take one dose of a
medication with its audit row, and finally the account, role and lock
statements. Those last ones manage server users and table locks; on Spark,
access control belongs to the catalog or the cluster and snapshots need no
locks, so they are recorded as skipped.
"""

from __future__ import annotations

import datetime as dt
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from careflow import schemas
from careflow.operators import changes, counts, hierarchy, ledger, stats
from careflow.operators.generate import generate_visits
from careflow.plans import reports
from careflow.plans.load import build_snapshots, load_base_tables
from careflow.session import work_dir
from careflow.sources.store import TableStore

STEP_SCHEMA = "step int, name string, status string, detail string, row_count bigint, seconds double"


def run_legacy_script(
    spark: SparkSession,
    root: str,
    duration: int = 60,
    generated_visits: int = 10,
    medication_id: int = 20,
    amount: int = 1,
    seed: int = 0,
) -> DataFrame:
    """Run every step and return one log row per step, with its wall-clock seconds."""
    log = []
    clock = [time.perf_counter()]

    def record(name: str, status: str, detail: str, rows: int | None = None) -> None:
        now = time.perf_counter()
        log.append((len(log) + 1, name, status, detail, rows, round(now - clock[0], 3)))
        clock[0] = now

    store = TableStore(spark, work_dir(spark, "legacy"))
    for name, schema in schemas.BASE_TABLES.items():
        store.create_table(name, schema)
    store.create_table("new_visits", schemas.NEW_VISITS)
    store.create_table("medication_changes", schemas.MEDICATION_CHANGES)
    record("create_schema", "ok", f"database {store.database}", len(schemas.BASE_TABLES) + 2)

    loaded = load_base_tables(spark, root, store).collect()
    record("load_base_tables", "ok", "no key or reference checks", sum(r["table_rows"] for r in loaded))

    snapshots = build_snapshots(spark, store).collect()
    for r in snapshots:
        record(f"snapshot {r['table_name']}", "ok", "stored copy", r["table_rows"])

    view = store.register_view("patient_info", reports.PATIENT_INFO_SQL)
    record("view patient_info", "ok", view, spark.table(view).count())

    base = store.row_counts(list(schemas.BASE_TABLES))
    mean = stats.avg_table_rows(base).first()["avg_row_count"]
    record("avg_table_rows", "ok", f"{mean}", None)

    levels = hierarchy.hierarchy_levels(store.table("nurses"))
    record("nurse_hierarchy", "ok", "levels from the roots", levels.count())

    fn = counts.register_count_visits(spark, store.qualified("visits"), name=f"count_visits_{store.database}")
    n = spark.sql(f"SELECT {fn}({int(duration)}) AS n").first()["n"]
    record("count_visits", "ok", f"visits of at least {duration} minutes", n)

    new = generate_visits(spark, store.table("patients"), n=generated_visits, seed=seed)
    store.append(new, "new_visits")
    record("generate_visits", "ok", f"seed {seed}", store.table("new_visits").count())

    medications = store.table("medications")
    try:
        next_version = store.materialize(ledger.take_dosage(medications, medication_id, amount), "medications_next")
        taken = F.col("medication_id") == medication_id
        audit = changes.audit_changes(
            medications.where(taken), next_version.where(taken), dt.datetime.now().replace(microsecond=0))
        store.append(changes.log_rows(audit, "withdrawal"), "medication_changes")
        record("take_dosage", "ok", f"medication {medication_id}, amount {amount}",
               store.table("medication_changes").count())
    except ledger.DosageRefused as refused:
        record("take_dosage", "refused", f"SQLSTATE {refused.sqlstate}: {refused.message}", 0)

    for statement in ("create_user", "drop_user", "list_users", "create_role", "grant", "drop_role",
                      "grant_role", "revoke", "lock_table", "unlock_tables"):
        record(statement, "skipped", "access control and locks belong to the catalog or the cluster", None)

    return spark.createDataFrame(log, STEP_SCHEMA).orderBy(F.col("step"))
