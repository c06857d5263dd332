"""Patients filed twice, planted among people made up for the test."""

from __future__ import annotations

import random

from careflow import schemas
from careflow.operators.matching import identity_matches
from careflow.sources.tables import from_rows


def test_planted_duplicates_are_found(spark):
    rng = random.Random(2)
    firsts = [a + b for a in ("Ja", "Pe", "Mi", "Zu", "Lu") for b in ("na", "tra", "lan", "zana", "káš")]
    lasts = [a + b + c for a in ("No", "Do", "Ma", "Krá", "Bě") for b in ("vá", "le", "ří", "du") for c in ("k", "ček", "lová", "n")]
    people = [(i, rng.choice(lasts), rng.choice(firsts), f"{rng.randint(1930, 2010)}-{rng.randint(1, 12):02}-{rng.randint(1, 28):02}",
               rng.choice(["Male", "Female"]), 1) for i in range(1, 2001)]
    faults = [
        lambda i, last, first, born, gender: (i, last[0] + last[2:], first, born, gender, None),
        lambda i, last, first, born, gender: (i, first, last, born, gender, None),
        lambda i, last, first, born, gender: (i, last.upper(), first.upper(), born.replace("-", "/"), gender, None),
        lambda i, last, first, born, gender: (i, last, first, born[:-1], gender, None),
        lambda i, last, first, born, gender: (i, last, first, born, None, None),
    ]
    copies = [faults[p[0] % 5](-p[0], *p[1:5]) for p in people if p[0] % 4 == 0]
    odd = [(5000, None, None, None, None, None), (5001, None, None, None, None, None), (5002, "", " ", "", "", None)]
    rows = people + copies + odd + people[:3]
    found = {(r[0], r[1]) for r in identity_matches(from_rows(spark, rows, schemas.PATIENTS)).collect()}
    planted = {(-c[0], c[0]) for c in copies}
    assert len(found & planted) >= 0.95 * len(planted)
    same = {(a[0], b[0]) for a in people for b in people if a[0] > b[0] and a[1:4] == b[1:4]}
    assert len(found & (planted | same)) >= 0.95 * len(found)
    assert identity_matches(from_rows(spark, [], schemas.PATIENTS)).count() == 0
