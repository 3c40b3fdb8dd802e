"""Laws of the loads checked on random small batches."""

import datetime as dt
import tempfile

from hypothesis import given, settings
from hypothesis import strategies as st

from taxilake.functions import month_text
from taxilake.operators.dedup import keep_latest
from taxilake.operators.tables import Partitioning, merge, read_table, table_exists

BY_MONTH = Partitioning("m", lambda: month_text("ts"), "ts", month_text)
SCHEMA = "id string, ts timestamp_ntz, v int"

ids = st.sampled_from(["a", "b", "c", "d", "e"])
days = st.integers(min_value=0, max_value=90).map(lambda d: dt.datetime(2020, 1, 1) + dt.timedelta(days=d))
values = st.one_of(st.none(), st.integers(min_value=-3, max_value=3))
rows = st.lists(st.tuples(ids, days, values), min_size=0, max_size=8)


def unique_by_id(data):
    seen = {}
    for i, t, v in data:
        seen.setdefault(i, (i, t, v))
    return list(seen.values())


def table(spark, path):
    if not table_exists(spark, path):
        return []
    return sorted(map(tuple, read_table(spark, path, BY_MONTH).select("id", "ts", "v").collect()), key=str)


@settings(max_examples=6, deadline=None)
@given(base=rows, batch=rows)
def test_merging_twice_equals_merging_once(spark, base, batch):
    once, twice = tempfile.mkdtemp(), tempfile.mkdtemp()
    b = spark.createDataFrame(unique_by_id(base), SCHEMA)
    x = spark.createDataFrame(unique_by_id(batch), SCHEMA)
    for p in (once, twice):
        merge(b, f"{p}/t", ["id"], BY_MONTH)
        merge(x, f"{p}/t", ["id"], BY_MONTH)
    merge(x, f"{twice}/t", ["id"], BY_MONTH)
    assert table(spark, f"{once}/t") == table(spark, f"{twice}/t")


@settings(max_examples=6, deadline=None)
@given(data=rows, seed=st.integers(min_value=0, max_value=1000))
def test_keep_latest_ignores_input_order(spark, data, seed):
    import random
    shuffled = list(data)
    random.Random(seed).shuffle(shuffled)
    a = keep_latest(spark.createDataFrame(data, SCHEMA), ["id"], "ts")
    b = keep_latest(spark.createDataFrame(shuffled, SCHEMA).repartition(3), ["id"], "ts")
    got_a = sorted(map(tuple, a.collect()), key=str)
    assert got_a == sorted(map(tuple, b.collect()), key=str)
    assert len(got_a) == len({i for i, _, _ in data})
    for i, t, v in got_a:
        assert t == max(r[1] for r in data if r[0] == i)
