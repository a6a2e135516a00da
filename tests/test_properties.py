"""Property checks on generated inputs: text normalisation against Python's own
strip and lower, and dense keys against a sort, whatever the partitioning."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tillroll.functions import normalized_text
from tillroll.operators import assign_keys

SPACES = " \t\n\x0b\x0c\r\x1c\x1d\x1e\x1f\x85\xa0\u1680\u2000\u2005\u200a\u2028\u2029\u202f\u205f\u3000"
WORD = "aAbB\xe9\xc9 \xdf\xe7\xc71-_\u200b"  # letters, a space inside, and a zero-width space, which is not white space


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.one_of(st.none(), st.text(alphabet=SPACES + WORD, max_size=12)), min_size=1, max_size=30))
def test_normalized_text_matches_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(normalized_text("v")).collect()]
    assert got == [None if v is None else v.strip().lower() for v in values]


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    st.lists(st.integers(min_value=0, max_value=50), min_size=1, max_size=300),
    st.integers(min_value=1, max_value=9),
    st.integers(min_value=1, max_value=7),
)
def test_assign_keys_is_a_dense_sort(spark, offsets, input_parts, range_parts):
    base = dt.datetime(2024, 1, 1)
    rows = [(i, base + dt.timedelta(minutes=m)) for i, m in enumerate(offsets, start=1)]
    df = spark.createDataFrame(rows, "id long, at timestamp_ntz").repartition(input_parts)
    got = {r[0]: r[1] for r in assign_keys(df, "k", ["at", "id"], partitions=range_parts).select("id", "k").collect()}
    expected = {i: k for k, (i, _) in enumerate(sorted(rows, key=lambda r: (r[1], r[0])), start=1)}
    assert got == expected
