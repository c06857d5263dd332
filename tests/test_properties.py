"""Property tests: the ordered operators equal a sequential loop under any partitioning."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from careflow import schemas
from careflow.operators import changes
from careflow.sources.tables import from_rows

from .conftest import bag
from .test_changes import loop_feed

T0 = dt.datetime(2024, 1, 1)

stocks = st.one_of(st.none(), st.integers(min_value=-3, max_value=40))
amounts = st.one_of(st.none(), st.integers(min_value=-20, max_value=12))
medication_ids = st.one_of(st.none(), st.sampled_from([1, 1, 1, 2, 3, 9]))


@st.composite
def feeds(draw, value):
    n = draw(st.integers(min_value=0, max_value=60))
    rows = []
    for seq in range(1, n + 1):
        row = (seq, T0 + dt.timedelta(seconds=seq), draw(medication_ids), draw(value))
        rows.append(row)
        if draw(st.booleans()) and draw(st.booleans()) and draw(st.booleans()):
            rows.append(row)
    return draw(st.permutations(rows))


SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))


@SETTINGS
@given(
    stock=st.lists(stocks, min_size=3, max_size=3),
    updates=feeds(st.one_of(st.none(), st.integers(min_value=0, max_value=4))),
    partitions=st.integers(min_value=1, max_value=12),
)
def test_feed_equals_loop(spark, stock, updates, partitions):
    meds = [(i + 1, f"M{i + 1}", s) for i, s in enumerate(stock)]
    m = from_rows(spark, meds, schemas.MEDICATIONS)
    u = from_rows(spark, updates, schemas.DOSAGE_UPDATES)
    got = changes.audit_feed(m, u, partitions=partitions).collect()
    assert bag(got) == bag(loop_feed(meds, updates))
