"""Runnable jobs: each reads the clinical tables of a folder and returns a DataFrame.

Every job takes ``(spark, root)``, where ``root`` is a folder holding one
Parquet table per name (``patients.parquet``, ``visits.parquet``, ...), and
reads all rows of the tables it needs. Jobs whose result is a stored table
(snapshots, logs, new stock versions) write it into a fresh
:class:`~careflow.sources.store.TableStore` below the session's checkpoint
folder and return the stored copy.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from careflow import schemas
from careflow.operators import changes, counts, hierarchy, integrity, ledger, replay, stats, synthesis
from careflow.operators.generate import generate_visits as generate_visit_rows
from careflow.plans import discovery, legacy, load as loading, records, repair, reports, wards
from careflow.session import work_dir
from careflow.sources.store import TableStore
from careflow.sources.tables import load, load_tables, table_path


def new_store(spark: SparkSession, label: str) -> TableStore:
    """A fresh, empty namespace for one run of a job."""
    return TableStore(spark, work_dir(spark, label))


def _snapshot(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    return new_store(spark, name).materialize(df, name)


# Join reports and snapshots ---------------------------------------------------

def patient_diagnosis_links(spark: SparkSession, root: str) -> DataFrame:
    """Same-id patient-diagnosis pairs, stored as a snapshot table."""
    t = load_tables(spark, root, ["patients", "diagnoses"])
    return _snapshot(spark, reports.patient_diagnosis_links(t["patients"], t["diagnoses"]), "patient_diagnosis_links")


def patient_medication_links(spark: SparkSession, root: str) -> DataFrame:
    """Same-id patient-medication pairs, stored as a snapshot table."""
    t = load_tables(spark, root, ["patients", "medications"])
    return _snapshot(spark, reports.patient_medication_links(t["patients"], t["medications"]), "patient_medication_links")


def patient_visit_links(spark: SparkSession, root: str) -> DataFrame:
    """Same-id patient-visit pairs with surname and visit facts, stored as a snapshot."""
    t = load_tables(spark, root, ["patients", "visits"])
    return _snapshot(spark, reports.patient_visit_links(t["patients"], t["visits"]), "patient_visit_links")


def patient_visit_report(spark: SparkSession, root: str) -> DataFrame:
    """The legacy visit report over same-id links, stored as a snapshot."""
    t = load_tables(spark, root, ["patients", "visits"])
    links = reports.patient_visit_links(t["patients"], t["visits"])
    return _snapshot(spark, reports.patient_visit_report(links, t["patients"], t["visits"]), "patient_visit_report")


def patient_visit_report_linked(spark: SparkSession, root: str) -> DataFrame:
    """Visit report over the real patient-visit link table."""
    t = load_tables(spark, root, ["patient_visits", "patients", "visits"])
    return reports.patient_visit_report_linked(t["patient_visits"], t["patients"], t["visits"])


def patient_medication_report(spark: SparkSession, root: str, dosage: int | None = 1) -> DataFrame:
    """The legacy report of patients on a medication of one dosage, stored as a snapshot."""
    t = load_tables(spark, root, ["patients", "medications"])
    links = reports.patient_medication_links(t["patients"], t["medications"])
    df = reports.patient_medication_report(links, t["patients"], t["medications"], dosage)
    return _snapshot(spark, df, "patient_medication_report")


def patient_medication_report_linked(spark: SparkSession, root: str, dosage: int | None = 1) -> DataFrame:
    """Patients on a medication of one dosage through the real link table."""
    t = load_tables(spark, root, ["patient_medications", "patients", "medications"])
    return reports.patient_medication_report_linked(t["patient_medications"], t["patients"], t["medications"], dosage)


def patient_diagnosis_report(spark: SparkSession, root: str) -> DataFrame:
    """Every patient with same-id diagnoses or NULLs, stored as a snapshot."""
    t = load_tables(spark, root, ["patients", "diagnoses"])
    links = reports.patient_diagnosis_links(t["patients"], t["diagnoses"])
    df = reports.patient_diagnosis_report(links, t["patients"], t["diagnoses"])
    return _snapshot(spark, df, "patient_diagnosis_report")


def room_nurse_roster(spark: SparkSession, root: str) -> DataFrame:
    """The legacy id-matched room-nurse roster, stored as a snapshot."""
    t = load_tables(spark, root, ["departments", "rooms", "nurses"])
    df = reports.room_nurse_roster(t["departments"], t["rooms"], t["nurses"])
    return _snapshot(spark, df, "room_nurse_roster")


def room_nurse_roster_by_department(spark: SparkSession, root: str) -> DataFrame:
    """Every room paired with every nurse of its department."""
    t = load_tables(spark, root, ["departments", "rooms", "nurses"])
    return reports.room_nurse_roster_by_department(t["departments"], t["rooms"], t["nurses"])


def nurse_supervisors(spark: SparkSession, root: str) -> DataFrame:
    """Each nurse with the name of the nurse who supervises them."""
    return reports.nurse_supervisors(load(spark, root, "nurses"))


def visits_by_department(spark: SparkSession, root: str) -> DataFrame:
    """Visits and visit minutes per department through the patient-visit links."""
    t = load_tables(spark, root, ["patient_visits", "patients", "rooms", "departments", "visits"])
    return reports.visits_by_department(t["patient_visits"], t["patients"], t["rooms"], t["departments"], t["visits"])


def attach_namespace(spark: SparkSession, root: str, names=None) -> TableStore:
    """A namespace listing the Parquet tables of ``root`` in place, without copying."""
    store = new_store(spark, "namespace")
    for name in names or schemas.NAMESPACE_TABLES:
        store.attach(name, table_path(root, name), schemas.NAMESPACE_TABLES[name])
    return store


def patient_info(spark: SparkSession, root: str) -> DataFrame:
    """Roomed patients with room, department and visit facts, read through a named view.

    The session view ``patient_info`` reads the tables' folders by path, so rows
    that land in them later show up at its next read.
    """
    tables = ", ".join(
        f"{name} AS (SELECT * FROM parquet.`{table_path(root, name)}`)"
        for name in ("patients", "rooms", "departments", "visits"))
    spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW patient_info AS WITH {tables} {reports.PATIENT_INFO_SQL}")
    return spark.table("patient_info")


def patient_records(spark: SparkSession, root: str) -> DataFrame:
    """Every patient's personal details, visits, medications and diagnoses in one row."""
    return records.patient_records(**load_tables(spark, root, [
        "patients", "rooms", "departments", "patient_visits", "visits", "patient_medications", "medications", "diagnoses"]))


def patient_return_visits(spark: SparkSession, root: str, days: int = 30) -> DataFrame:
    """Each patient's visit days, with the time since the last one and whether it is at most ``days``."""
    return records.patient_return_visits(load(spark, root, "patient_visits"), load(spark, root, "visits"), days)


# Counts -----------------------------------------------------------------------

def count_visits(spark: SparkSession, root: str, duration: int | None = 60) -> DataFrame:
    """Visits lasting at least ``duration`` minutes."""
    return counts.count_visits(load(spark, root, "visits"), duration)


def count_visits_many(spark: SparkSession, root: str, thresholds=counts.DEFAULT_THRESHOLDS) -> DataFrame:
    """The visit count for each of a table of thresholds."""
    return counts.count_visits_many(load(spark, root, "visits"), counts.thresholds_frame(spark, thresholds))


def count_visits_many_estimate(spark: SparkSession, root: str, thresholds=counts.DEFAULT_THRESHOLDS) -> DataFrame:
    """Approximate visit counts per threshold from a quantile sketch."""
    return counts.count_visits_many_estimate(load(spark, root, "visits"), counts.thresholds_frame(spark, thresholds))


def count_visits_per_visit(spark: SparkSession, root: str) -> DataFrame:
    """For every visit, the visits lasting at least as long, via a SQL function."""
    store = attach_namespace(spark, root, ["visits"])
    fn = counts.register_count_visits(spark, store.qualified("visits"), name=f"count_visits_{store.database}")
    return spark.sql(
        f"SELECT visit_id, visit_duration, {fn}(visit_duration) AS visit_count FROM {store.qualified('visits')}"
    )


# Hierarchy --------------------------------------------------------------------

def nurse_hierarchy_levels(spark: SparkSession, root: str, max_depth: int | None = 100) -> DataFrame:
    """Level of each nurse reachable from a root of the supervisor forest."""
    return hierarchy.hierarchy_levels(load(spark, root, "nurses"), max_depth=max_depth)


def nurse_hierarchy_unreachable(spark: SparkSession, root: str) -> DataFrame:
    """Nurses no root reaches, with why their chain breaks."""
    return hierarchy.hierarchy_unreachable(load(spark, root, "nurses"))


def nurse_team_sizes(spark: SparkSession, root: str) -> DataFrame:
    """How many nurses each nurse supervises, directly and at any depth."""
    return hierarchy.team_sizes(load(spark, root, "nurses"))


# Integrity --------------------------------------------------------------------

def base_tables_repair(spark: SparkSession, root: str) -> DataFrame:
    """Store the loadable rows of the base tables and set aside all others with their reason."""
    return repair.repair_base_tables(spark, root, new_store(spark, "repaired"))


def required_column_nulls(spark: SparkSession, root: str) -> DataFrame:
    """NULL counts of the ten declared-required columns."""
    return integrity.null_counts(load_tables(spark, root, schemas.BASE_TABLES), schemas.REQUIRED_COLUMNS)


def primary_key_violations(spark: SparkSession, root: str) -> DataFrame:
    """Primary-key values that are NULL or repeated, per base table."""
    return integrity.key_violations(load_tables(spark, root, schemas.BASE_TABLES), schemas.PRIMARY_KEYS)


def foreign_key_orphans(spark: SparkSession, root: str) -> DataFrame:
    """Base-table rows whose declared reference points to no parent row."""
    tables = load_tables(spark, root, ["patients", "rooms", "nurses", "departments"])
    return integrity.foreign_key_orphans(tables, schemas.FOREIGN_KEYS)


def link_orphans(spark: SparkSession, root: str) -> DataFrame:
    """Dangling link-table references, counted per value."""
    tables = load_tables(spark, root, ["patient_visits", "patient_medications", "patients", "visits", "medications"])
    return integrity.link_orphans(tables, schemas.LINK_REFERENCES)


def medication_name_prefix_collisions(spark: SparkSession, root: str, n: int = 1) -> DataFrame:
    """Medication names sharing their first ``n`` characters, ignoring case and accents."""
    return integrity.prefix_collisions(load(spark, root, "medications"), "medication_name", n)


def reference_discovery(spark: SparkSession, root: str) -> DataFrame:
    """Columns of the clinical tables that could be keys, and the columns that refer to them, found in the data."""
    return discovery.discover_references(load_tables(spark, root, schemas.NAMESPACE_TABLES))


# Table statistics -------------------------------------------------------------

def table_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Every table of the clinical namespace with its exact row count."""
    return attach_namespace(spark, root).row_counts()


def avg_table_rows(spark: SparkSession, root: str) -> DataFrame:
    """Mean exact row count over the seven base tables."""
    store = attach_namespace(spark, root, list(schemas.BASE_TABLES))
    return stats.avg_table_rows(store.row_counts())


def avg_table_rows_estimate(spark: SparkSession, root: str) -> DataFrame:
    """Mean row count over the seven base tables from Parquet footer metadata."""
    paths = {name: table_path(root, name) for name in schemas.BASE_TABLES}
    return stats.avg_table_rows(stats.footer_row_counts(spark, paths))


# Stock ledger -----------------------------------------------------------------

def _stored_ledger(spark: SparkSession, root: str) -> tuple[TableStore, DataFrame, DataFrame]:
    t = load_tables(spark, root, ["medications", "dosage_requests"])
    store = new_store(spark, "ledger")
    stored = store.materialize(ledger.dosage_ledger(t["medications"], t["dosage_requests"]), "dosage_ledger")
    return store, t["medications"], stored


def dosage_ledger(spark: SparkSession, root: str) -> DataFrame:
    """All withdrawal requests applied in order, written once as the ledger table."""
    return _stored_ledger(spark, root)[2]


def dosage_balances(spark: SparkSession, root: str) -> DataFrame:
    """The stock table after all withdrawals, written as a new version."""
    store, medications, stored = _stored_ledger(spark, root)
    return store.materialize(ledger.dosage_balances(medications, stored), "medications_next")


def dosage_rejections(spark: SparkSession, root: str) -> DataFrame:
    """Refused withdrawals with SQLSTATE 45000 and the legacy message."""
    return ledger.dosage_rejections(_stored_ledger(spark, root)[2])


def _append_changes(store: TableStore, rows: DataFrame, source: str | None = None) -> None:
    store.create_table("medication_changes", schemas.MEDICATION_CHANGES)
    store.append(changes.log_rows(rows, source) if source else rows, "medication_changes")


def withdrawal_audit_log(spark: SparkSession, root: str, log: TableStore | None = None) -> DataFrame:
    """Audit rows of withdrawals that changed a stock, appended to the change log (of ``log``, if given)."""
    store, medications, stored = _stored_ledger(spark, root)
    audit = store.materialize(ledger.withdrawal_audit(stored, medications), "withdrawal_audit")
    _append_changes(log or store, audit, "withdrawal")
    return audit


def dosage_audit(spark: SparkSession, root: str, changed_at: dt.datetime | None = None) -> DataFrame:
    """Medications whose stock differs before and after the withdrawals."""
    store, medications, stored = _stored_ledger(spark, root)
    after = store.materialize(ledger.dosage_balances(medications, stored), "medications_next")
    when = changed_at or dt.datetime.now().replace(microsecond=0)
    audit = store.materialize(changes.audit_changes(medications, after, when), "dosage_audit")
    _append_changes(store, audit, "withdrawal")
    return audit


def take_dosage(spark: SparkSession, root: str, medication_id: int | None = 20, amount: int | None = 1) -> DataFrame:
    """One guarded withdrawal; writes the next stock version and its audit row."""
    medications = load(spark, root, "medications")
    next_version = ledger.take_dosage(medications, medication_id, amount)
    store = new_store(spark, "take_dosage")
    stored = store.materialize(next_version, "medications_next")
    when = dt.datetime.now().replace(microsecond=0)
    taken = F.col("medication_id") == medication_id
    _append_changes(store, changes.audit_changes(medications.where(taken), stored.where(taken), when), "withdrawal")
    return stored


def dosage_request_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Requests set aside before the ledger (replays, NULL id or amount), with the reason."""
    accepted, set_aside = ledger.request_quarantine(load(spark, root, "dosage_requests"))
    store = new_store(spark, "quarantine")
    store.materialize(accepted, "dosage_requests_clean")
    return store.materialize(set_aside, "dosage_requests_quarantine")


# Stock updates ----------------------------------------------------------------

def dosage_audit_feed(spark: SparkSession, root: str, log: TableStore | None = None) -> DataFrame:
    """Change log of the stock updates, appended to the change log table (of ``log``, if given)."""
    t = load_tables(spark, root, ["medications", "dosage_updates"])
    store = new_store(spark, "audit_feed")
    feed = store.materialize(changes.audit_feed(t["medications"], t["dosage_updates"]), "dosage_audit_feed")
    _append_changes(log or store, feed, "update")
    return feed


def medication_changes_log(spark: SparkSession, root: str, log: TableStore | None = None) -> DataFrame:
    """The change log after withdrawals and updates have added to it; a lasting ``log`` keeps what it held."""
    log = log or new_store(spark, "changes")
    withdrawal_audit_log(spark, root, log)
    dosage_audit_feed(spark, root, log)
    return log.table("medication_changes")


def medications_apply_updates(spark: SparkSession, root: str) -> DataFrame:
    """Medications after merging the stock updates, stored as the new version."""
    t = load_tables(spark, root, ["medications", "dosage_updates"])
    store = new_store(spark, "apply_updates")
    merged = store.materialize(changes.apply_updates(t["medications"], t["dosage_updates"]), "medications_next")
    _append_changes(store, changes.audit_feed(t["medications"], t["dosage_updates"]), "update")
    return merged


def _stored_events(spark: SparkSession, root: str) -> tuple[TableStore, DataFrame, DataFrame]:
    t = load_tables(spark, root, ["medications", "dosage_updates", "dosage_requests"])
    store = new_store(spark, "stock_events")
    return store, t["medications"], store.materialize(replay.stock_events(**{
        "medications": t["medications"], "updates": t["dosage_updates"], "requests": t["dosage_requests"]}), "stock_events")


def medication_stock_replay(spark: SparkSession, root: str, log: TableStore | None = None) -> DataFrame:
    """The stock after updates and withdrawals in time order, as a new version; changes go to the change log (of ``log``, if given)."""
    store, medications, events = _stored_events(spark, root)
    _append_changes(log or store, replay.stock_changes(medications, events))
    return store.materialize(replay.replayed_stock(medications, events), "medications_next")


def medication_stockouts(spark: SparkSession, root: str) -> DataFrame:
    """Every period in which a medication was out of stock, with the withdrawals refused meanwhile."""
    return replay.stockouts(_stored_events(spark, root)[2])


def medication_stock_at_visits(spark: SparkSession, root: str) -> DataFrame:
    """For each day on which a patient visits, the stock of each of their medications that morning."""
    t = load_tables(spark, root, ["patient_visits", "visits", "patient_medications"])
    return records.stock_at_visits(
        records.visit_days(t["patient_visits"], t["visits"]), t["patient_medications"], _stored_events(spark, root)[2])


def ward_overview(spark: SparkSession, root: str, store: TableStore | None = None) -> DataFrame:
    """One row for each ward, from raw tables: staff, patients, visits and medications that have run out.

    Leaves the repaired base tables, their quarantines, the new stock, the
    change log and the overview in ``store``, which must not hold them yet.
    """
    store = store or new_store(spark, "wards")
    repair.repair_base_tables(spark, root, store)
    kept = {name: store.table(name) for name in schemas.BASE_TABLES}
    t = load_tables(spark, root, ["dosage_updates", "dosage_requests", "patient_visits", "patient_medications"])
    events = store.materialize(
        replay.stock_events(kept["medications"], t["dosage_updates"], t["dosage_requests"]), "stock_events")
    _append_changes(store, replay.stock_changes(kept["medications"], events))
    stock = store.materialize(replay.replayed_stock(kept["medications"], events), "medications_next")
    return store.materialize(wards.ward_overview(kept, t["patient_visits"], t["patient_medications"], stock), "ward_overview")


def patient_research_release(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """Patients' diagnoses without names or ids, for groups of at least ``k`` patients who look alike."""
    store = new_store(spark, "release")
    repair.repair_base_tables(spark, root, store, ["departments", "rooms", "patients", "diagnoses"])
    return wards.research_release(store.table("patients"), store.table("rooms"), store.table("diagnoses"), k)


MEDICATION_CHANGES_LOG_SQL = f"""
SELECT 'withdrawal' AS source, seq, medication_id, name, dosage_before, dosage_after, change_time
FROM ({ledger.WITHDRAWAL_AUDIT_LOG_SQL})
UNION ALL
SELECT 'update', seq, medication_id, name, dosage_before, dosage_after, change_time
FROM ({changes.DOSAGE_AUDIT_FEED_SQL})
"""


# Loading, snapshots and the legacy script -------------------------------------

def base_tables_load(spark: SparkSession, root: str) -> DataFrame:
    """Load the seven raw base tables into empty typed tables without checks."""
    return loading.load_base_tables(spark, root, new_store(spark, "base-load"))


def checked_base_load(spark: SparkSession, root: str, foreign_key_checks: bool = True) -> DataFrame:
    """Load the base tables parent-first; each batch is appended whole or refused whole."""
    return loading.checked_load(spark, root, new_store(spark, "checked-load"), foreign_key_checks)


def derived_snapshots_build(spark: SparkSession, root: str) -> DataFrame:
    """Load the base tables, then store the seven derived snapshot tables and count them."""
    store = new_store(spark, "snapshots")
    loading.load_base_tables(spark, root, store).collect()
    return loading.build_snapshots(spark, store)


def legacy_script_run(spark: SparkSession, root: str) -> DataFrame:
    """Every step of the legacy script, end to end, with one log row per step."""
    return legacy.run_legacy_script(spark, root)


def generate_visits(spark: SparkSession, root: str, n: int = 10, seed: int = 0,
                    start_date: dt.date | None = None, store: TableStore | None = None) -> DataFrame:
    """``n`` reproducible random visits for patients drawn from the patients table, appended to ``new_visits``."""
    store = store or new_store(spark, "visits")
    rows = generate_visit_rows(spark, load(spark, root, "patients"), n=n, seed=seed, start_date=start_date)
    store.create_table("new_visits", schemas.NEW_VISITS)
    store.append(rows, "new_visits")
    return rows


def generate_test_tables(spark: SparkSession, root: str, seed: int = 0, store: TableStore | None = None) -> DataFrame:
    """Seven made-up base tables that resemble those of ``root``, stored under their schemas and returned as one."""
    store = store or new_store(spark, "made-up")
    for name, rows in synthesis.synthetic_tables(load_tables(spark, root, loading.CHECKED_ORDER), seed).items():
        store.create_table(name, schemas.BASE_TABLES[name])
        store.append(rows, name)
    return synthesis.one_frame({name: store.table(name) for name in loading.CHECKED_ORDER})
