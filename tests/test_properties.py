"""Properties of the merge, checked on small generated tables."""

from __future__ import annotations

from datetime import datetime

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from quayside import schemas
from quayside.operators.merge import upsert_if_changed

COLS = "id bigint, name string, updated_at timestamp_ntz"
STAMPS = [None, datetime(2024, 1, 1), datetime(2024, 1, 2)]

rows = st.dictionaries(
    keys=st.integers(min_value=0, max_value=6),
    values=st.tuples(st.sampled_from([None, "", "a", "b"]), st.sampled_from(STAMPS)),
    max_size=6,
)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(target=rows, source=rows)
def test_merge_properties(spark, target, source):
    schema = schemas.schema(COLS)
    t = spark.createDataFrame([(k, *v) for k, v in target.items()], schema)
    s = spark.createDataFrame([(k, *v) for k, v in source.items()], schema)
    once = upsert_if_changed(t, s, ["id"], ["updated_at"], ["name", "updated_at"])
    got = {r["id"]: (r["name"], r["updated_at"]) for r in once.collect()}
    assert set(got) == set(target) | set(source)
    for k in got:
        if k in target and k in source:
            want = source[k] if target[k][1] != source[k][1] else target[k]
        else:
            want = source.get(k, target.get(k))
        assert got[k] == want
    twice = upsert_if_changed(once, s, ["id"], ["updated_at"], ["name", "updated_at"])
    assert sorted(map(tuple, twice.collect()), key=repr) == sorted(map(tuple, once.collect()), key=repr)
