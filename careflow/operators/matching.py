"""People who are filed more than once, found by details that nearly agree.

Candidates share a birth date and one name, or both names and a birth month.
How much each pattern of agreement counts is learned from the table: the more
pairs show it than would by chance, the likelier they are one person.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from careflow.functions.text import fold_case_and_accents
from careflow.plans.records import visit_day
from careflow.session import ship_package, work_dir

LEVELS = ["names", "born", "gender"]
# People compared with each other to learn how often details agree by chance.
SAMPLE = 3_000


def _details(people: DataFrame, id_col: str) -> DataFrame:
    """Each id with its details in one spelling: names without case and accents, and the digits of the birth date."""
    def plain(name: str) -> Column:
        return F.nullif(F.trim(fold_case_and_accents(F.col(name))), F.lit(""))

    born = F.coalesce(F.date_format(visit_day(F.col("date_of_birth")), "yyyyMMdd"), F.regexp_replace("date_of_birth", "[^0-9]", ""))
    gender = F.left(F.lower(F.trim("gender")), F.lit(1))
    return people.select(F.col(id_col).alias("id"), "first_name", "last_name", "date_of_birth", "gender").distinct().select(
        "id", plain("first_name").alias("first"), plain("last_name").alias("last"), F.nullif(born, F.lit("")).alias("born"),
        F.when(gender.isin("m", "f"), gender).alias("gender")).distinct()


def _levels() -> list[Column]:
    """How far two profiles ``a`` and ``b`` agree: 3 fully, 2 but for one character, 1 in one name or the birth month."""
    def equal(x: str, y: str) -> Column:
        return F.coalesce(F.col(x) == F.col(y), F.lit(False))

    def near(x: str, y: str) -> Column:
        return F.coalesce(F.levenshtein(F.col(x), F.col(y), 1) >= 0, F.lit(False))

    ways = [("a.first", "b.first", "a.last", "b.last"), ("a.first", "b.last", "a.last", "b.first")]
    both = [equal(w, x) & equal(y, z) for w, x, y, z in ways]
    close = [(equal(w, x) & near(y, z)) | (near(w, x) & equal(y, z)) for w, x, y, z in ways]
    one = [equal(w, x) | equal(y, z) for w, x, y, z in ways]
    month = F.left("a.born", F.lit(6)) == F.left("b.born", F.lit(6))
    return [
        F.when(both[0] | both[1], 3).when(close[0] | close[1], 2).when(one[0] | one[1], 1).otherwise(0).alias("names"),
        F.when(equal("a.born", "b.born"), 3).when(month & near("a.born", "b.born"), 2).when(month, 1).otherwise(0).alias("born"),
        F.when(equal("a.gender", "b.gender"), 3).when(F.col("a.gender") != F.col("b.gender"), 0).otherwise(1).alias("gender"),
    ]


def _chances(profiles: DataFrame) -> list[dict[int, float]]:
    """How often two different people agree by chance in names, birth date and gender, for every level."""
    drawn = profiles.orderBy(F.xxhash64("p"), "p").limit(2 * SAMPLE).withColumn("half", F.xxhash64("p", F.lit(1)) % 2 == 0)
    one, two = drawn.where("half").select(F.col("p").alias("a")), drawn.where("NOT half").select(F.col("p").alias("b"))
    # At most SAMPLE squared pairs, whatever the table's size.
    counts = one.crossJoin(two).select(*_levels()).groupBy(*LEVELS).count().collect()
    total = sum(r["count"] for r in counts)
    return [{level: (sum(r["count"] for r in counts if r[name] == level) + 0.5) / (total + 1) for level in range(4)} for name in LEVELS]


def identity_matches(people: DataFrame, id_col: str = "patient_id", least: float = 0.5) -> DataFrame:
    """Pairs of different ids that are probably one person, ``(id, other_id, score)`` with the higher id first.

    Names may be misspelt by a character, swapped or without accents, birth
    dates may differ in a character or in layout, and genders may be missing.
    A row without a name or a birth date takes part as far as it has a
    candidate key. Equal details are compared once, however many ids have them.
    """
    spark = people.sparkSession
    ship_package(spark)
    folder = work_dir(spark, "details")
    _details(people, id_col).write.parquet(f"{folder}/rows")
    rows = spark.read.parquet(f"{folder}/rows")
    columns = ["first", "last", "born", "gender"]
    names = F.array_join(F.sort_array(F.array("first", "last")), " ", "?")
    month = F.when(F.col("first").isNotNull() & F.col("last").isNotNull(), F.concat_ws(" ", names, F.left("born", F.lit(6))))
    keyed = rows.select(*columns).distinct().withColumn("key", F.explode(F.array_distinct(F.array(
        F.concat(F.lit("d"), "born", F.lit(" "), "first"), F.concat(F.lit("d"), "born", F.lit(" "), "last"),
        F.when(F.col("born").isNotNull(), month))))).where("key IS NOT NULL").select("key", F.struct(*columns).alias("p"))
    met = keyed.select("key", F.col("p").alias("a")).join(keyed.select("key", F.col("p").alias("b")), "key").where("a <= b").drop("key").distinct()
    met.select("a", "b", *_levels()).write.parquet(f"{folder}/pairs")
    pairs = spark.read.parquet(f"{folder}/pairs")
    # At most one row for each combination of levels.
    patterns = pairs.where("a <> b").groupBy(*LEVELS).count().collect()
    profiles = rows.select(F.struct(*columns).alias("p")).distinct()
    chances, n = _chances(profiles), profiles.count()
    scores = {(3, 3, level): 1.0 for level in (1, 3)}
    for r in patterns:
        by_chance = n * (n - 1) / 2
        for name, chance in zip(LEVELS, chances, strict=True):
            by_chance *= chance[r[name]]
        scores[tuple(r[name] for name in LEVELS)] = max(0.0, 1 - by_chance / r["count"])
    weights = spark.createDataFrame([(*levels, score) for levels, score in scores.items()], "names int, born int, gender int, score double")
    likely = pairs.join(F.broadcast(weights), LEVELS).where(F.col("score") >= least).select("a", "b", "score")
    held = rows.select("id", F.struct(*columns).alias("p"))
    return (
        likely.join(held.select(F.col("id").alias("one"), F.col("p").alias("a")), "a")
        .join(held.select(F.col("id").alias("two"), F.col("p").alias("b")), "b").where("one <> two")
        .groupBy(F.greatest("one", "two").alias(id_col), F.least("one", "two").alias("other_id")).agg(F.max("score").alias("score"))
    )
