"""Audit two copies of an archive table: what is damaged or missing where, and which copy can restore it.

Each copy becomes a hash tree over its record ids. A damaged record's leaf names
its copy, so it differs even from an equally damaged one. Only branches that
differ are followed, and only their records are looked at one by one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from careflow.llm.fixity import ARCHIVE_BYTES, damaged_records, hash_tree
from careflow.llm.storage import stored

# A record's share of the tree's offsets: 256 records lie under each of its lowest inner nodes.
SLOT_BITS = 8
TREE_BITS = (ARCHIVE_BYTES >> SLOT_BITS).bit_length() - 1


def record_states(copy: DataFrame, name: str) -> DataFrame:
    """``record_id``, ``state`` and ``leaf`` of each record; ``name`` is the copy's."""
    digest = F.sha2("content", 256)
    intact = F.coalesce(F.lower("sha256") == digest, F.lit(False))
    return copy.select(
        F.col("record_id").cast("long"), F.when(intact, "intact").otherwise("damaged").alias("state"),
        F.when(intact, digest).otherwise(f"damaged in {name}").alias("leaf"))


def audit_copies(primary: DataFrame, mirror: DataFrame) -> DataFrame:
    """One row for each record that is not intact with equal content in both copies.

    Both tables have ``record_id``, ``content`` and the ``sha256`` noted when the copy
    was written. Returns ``record_id``, ``primary_state``, ``mirror_state`` (``intact``,
    ``damaged`` or ``missing``) and ``restore_from``: the copy that alone is intact, or
    NULL. NULL contents and checksums are damage, an empty text is a text, and further
    columns are ignored. Record ids must be unique and not NULL within a copy.
    """
    sides = {name: stored(record_states(copy, name), name) for name, copy in (("primary", primary), ("mirror", mirror))}
    trees = [
        hash_tree(side.select(
            F.shiftright("record_id", TREE_BITS).alias("archive"),
            F.shiftleft(F.col("record_id").bitwiseAND(F.lit((1 << TREE_BITS) - 1)), SLOT_BITS).alias("offset"),
            F.col("leaf").alias("record")))
        for side in sides.values()]
    found = damaged_records(*trees).select(
        (F.shiftleft("archive", TREE_BITS) + F.shiftright("offset", SLOT_BITS)).alias("record_id"))
    for name, side in sides.items():
        found = found.join(side.select("record_id", F.col("state").alias(f"{name}_state")), "record_id", "left")
    found = found.fillna("missing", ["primary_state", "mirror_state"])
    alone = [F.when((F.col(f"{a}_state") == "intact") & (F.col(f"{b}_state") != "intact"), a)
             for a, b in (("primary", "mirror"), ("mirror", "primary"))]
    return found.select("record_id", "primary_state", "mirror_state", F.coalesce(*alone).alias("restore_from"))


AUDIT_COPIES_SQL = """
WITH compared AS (
  SELECT record_id, p.content AS ours, m.content AS theirs,
    CASE WHEN p.record_id IS NULL THEN 'missing' WHEN lower(p.sha256) = sha256(p.content) THEN 'intact' ELSE 'damaged' END AS primary_state,
    CASE WHEN m.record_id IS NULL THEN 'missing' WHEN lower(m.sha256) = sha256(m.content) THEN 'intact' ELSE 'damaged' END AS mirror_state
  FROM archive_primary p FULL JOIN archive_mirror m USING (record_id)
)
SELECT record_id, primary_state, mirror_state,
  CASE WHEN primary_state = 'intact' AND mirror_state <> 'intact' THEN 'primary'
       WHEN mirror_state = 'intact' AND primary_state <> 'intact' THEN 'mirror' END AS restore_from
FROM compared WHERE NOT (primary_state = 'intact' AND mirror_state = 'intact' AND ours = theirs)
"""
