"""Whole sets of made-up base tables that keep the shares, room occupancy and references of real ones.

Source rows are numbered in the order of the value whose shares count, and new
row ``i`` of ``n`` takes its values from around place ``i / n`` in that order. Shares
thus stay within one row of the source's, however rare a value is, and neither
a histogram nor a table of ids has to fit in one place. Each row takes its
details from several neighbours, so that no source row returns whole.
"""

from __future__ import annotations

from functools import reduce
from math import gcd

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from careflow import schemas
from careflow.operators.generate import dense_index, random_int
from careflow.session import partitions_for, work_dir

# Diagnosis texts of fewer rows may be notes on one person and are not used.
COMMON = 5


def numbered(rows: DataFrame, order: list[str]) -> DataFrame:
    """``rows`` with ``place``, from 0 without gaps in the given order, and stored so that it never changes.

    Equal rows are dealt over partitions, so one very frequent row is no burden.
    """
    spark, folder = rows.sparkSession, work_dir(rows.sparkSession, "numbered")
    keys = [*order, "_copy"]
    (rows.withColumn("_copy", F.monotonically_increasing_id())
        .repartitionByRange(partitions_for(rows), *keys).sortWithinPartitions(*keys)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_row", F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1)))
        .drop("_copy").write.parquet(folder))
    stored = spark.read.parquet(folder)
    sizes = stored.groupBy("_part").count()
    # One row for each partition, so neither the window nor the broadcast grows with the rows.
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    before = sizes.select("_part", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("_before"))
    return stored.join(F.broadcast(before), "_part").withColumn("place", F.col("_before") + F.col("_row")).drop(
        "_part", "_row", "_before")


def new_id(row: Column, n: int, seed: int) -> Column:
    """The id, from 1 to ``n``, of each row from 0 to ``n - 1``: all different, and in no visible order."""
    step = min(max(1, int(n * 0.618) + seed % 97), (1 << 62) // max(n, 1))
    while gcd(step, n) > 1:
        step -= 1
    return (row * F.lit(step) + F.lit(seed % max(n, 1))) % F.lit(max(n, 1)) + 1


def recombined(source: DataFrame, n: int, by: list[Column], parts: list[list[str]], seed: int) -> DataFrame:
    """``n`` rows, numbered by ``row``, whose ``parts`` each come from another of the neighbours in the order ``by``.

    Columns of one part stay together. An empty source gives no rows.
    """
    total = source.count()
    rows = source.select(
        *source.columns, *[c.alias(f"_by{i}") for i, c in enumerate(by)], F.xxhash64(F.lit(seed), *source.columns).alias("_mix"))
    places = numbered(rows, [*[f"_by{i}" for i in range(len(by))], "_mix", *source.columns])
    made = source.sparkSession.range(n if total else 0).withColumnRenamed("id", "row")
    at = F.least(F.floor((F.col("row") + 0.5) * (total / max(n, 1))), F.lit(total - 1))
    for shift, columns in enumerate(parts):
        made = made.withColumn("place", (at + shift) % F.lit(max(total, 1))).join(places.select("place", *columns), "place").drop("place")
    return made


def _new_keys(table: DataFrame, key: str, seed: int) -> tuple[DataFrame, int]:
    """The new id of each distinct key of a source table, and their number."""
    index = dense_index(table, key)
    n = index.count()
    return index.select(F.col(key).alias("_old"), new_id(F.col("index"), n, seed).alias("_new")), n


def _referred(rows: DataFrame, column: str, keys: DataFrame, n: int, seed: int) -> DataFrame:
    """References carried over to the new ids; those that led nowhere get a random one. Without parents there are no rows."""
    if not n:
        return rows.limit(0)
    found = rows.join(keys, F.col(column) == F.col("_old"), "left")
    return found.withColumn(column, F.coalesce("_new", random_int(F.col("row"), 1, n, seed, column))).drop("_old", "_new")


def _beds(patients: DataFrame, rooms: DataFrame, n_rooms: int, n: int, seed: int) -> DataFrame:
    """A room for each new patient, with as many rooms of each occupancy as in the source.

    Patients beyond those whose rooms are known, or missing ones, are spread over the fullest rooms.
    """
    taken = patients.select("patient_id", "room_id").distinct().join(rooms, F.col("room_id") == F.col("_old")).select("_new", "patient_id")
    sizes = taken.groupBy("_new").agg(F.count("*").alias("_size"))
    beds = numbered(taken.join(sizes, "_new"), ["_size", "_new", "patient_id"]).select("place", F.col("_new").alias("room_id"))
    total = beds.count()
    kept = max(0, total - 2 * abs(total - n))
    spread = kept + F.floor((F.col("row") - kept) * ((total - kept) / max(n - kept, 1)))
    place = F.when(F.col("row") < kept, F.col("row")).otherwise(F.least(spread, F.lit(total - 1)))
    made = patients.sparkSession.range(n if n_rooms else 0).withColumnRenamed("id", "row").withColumn("place", place)
    return made.join(beds, "place", "left").select(
        (new_id(F.col("row"), n, seed + 1) - 1).alias("row"),
        F.coalesce("room_id", random_int(F.col("row"), 1, max(n_rooms, 1), seed, "room")).alias("room_id"))


def _without_real_people(made: DataFrame, patients: DataFrame) -> DataFrame:
    """Made-up patients; one who has the names and birth date of a real patient loses the date."""
    person = ["last_name", "first_name", "date_of_birth"]
    real = patients.select(*person).distinct().withColumn("_real", F.lit(True))
    return made.join(real, person, "left").withColumn("date_of_birth", F.when(F.col("_real").isNull(), F.col("date_of_birth")))


def synthetic_tables(tables: dict[str, DataFrame], seed: int = 0) -> dict[str, DataFrame]:
    """The seven base tables anew, each with as many rows as its source has distinct keys.

    Keys are unique, references hold, and supervisors form a forest with the
    source's share of nurses without one and its mean team size. The same seed
    and source rows give the same rows, whatever their order or partitioning.
    """
    departments, n_departments = _new_keys(tables["departments"], "department_id", seed)
    rooms, n_rooms = _new_keys(tables["rooms"], "room_id", seed)
    counts = {name: tables[name].agg(F.count_distinct(key)).first()[0] for name, key in schemas.PRIMARY_KEYS.items()}

    def draw(name: str, by: list[Column], *parts: list[str], source: DataFrame | None = None) -> DataFrame:
        return recombined(tables[name] if source is None else source, counts[name], by, list(parts), seed)

    teams = tables["nurses"].agg(F.count("supervisor_id"), F.count_distinct("supervisor_id")).first()
    boss = F.floor((F.col("row") - 1) / max(teams[0] / max(teams[1], 1), 1.0))
    results = tables["diagnoses"].groupBy("diagnosis_result").count().where(F.col("count") >= COMMON).select(
        "diagnosis_result", F.col("diagnosis_result").alias("_common"))
    diagnoses = tables["diagnoses"].join(results, "diagnosis_result", "left").select(
        "diagnosis_id", "date_of_diagnosis", F.col("_common").alias("diagnosis_result"))
    made = {
        "departments": draw("departments", [], ["department_name"]),
        "rooms": _referred(draw("rooms", [], ["room_number"], ["department_id"]), "department_id", departments, n_departments, seed),
        "nurses": _referred(
            draw("nurses", [F.col("supervisor_id").isNotNull()], ["supervisor_id", "last_name"], ["first_name"], ["department_id"]),
            "department_id", departments, n_departments, seed,
        ).withColumn("supervisor_id", F.when(
            (F.col("row") > 0) & F.col("supervisor_id").isNotNull(), new_id(boss, counts["nurses"], seed))),
        "patients": _without_real_people(
            draw("patients", [F.col("gender")], ["gender", "last_name"], ["first_name"], ["date_of_birth"]), tables["patients"],
        ).join(_beds(tables["patients"], rooms, n_rooms, counts["patients"], seed), "row"),
        "diagnoses": draw("diagnoses", [], ["date_of_diagnosis"], ["diagnosis_result"], source=diagnoses),
        "medications": draw("medications", [F.col("dosage")], ["dosage"], ["medication_name"]),
        "visits": draw("visits", [F.col("visit_duration")], ["visit_duration"], ["visit_date"]),
    }
    return {
        name: rows.withColumn(schemas.PRIMARY_KEYS[name], new_id(F.col("row"), counts[name], seed)).select(
            [F.col(f.name).cast(f.dataType) for f in schemas.BASE_TABLES[name]])
        for name, rows in made.items()
    }


def one_frame(tables: dict[str, DataFrame]) -> DataFrame:
    """All rows of several base tables, with their ``table_name``; columns that a table lacks are NULL."""
    named = [rows.select(F.lit(name).alias("table_name"), "*") for name, rows in tables.items()]
    columns = ["table_name", *dict.fromkeys(c for name in tables for c in tables[name].columns)]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), named).select(*columns)
