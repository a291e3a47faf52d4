"""Property tests: Spark parsers agree with the row-by-row restatement on random inputs."""

import json

from hypothesis import HealthCheck, given, settings, strategies as st
from pyspark.sql import functions as F

import restated_cleaning as ref
from pasarlens.functions.specs import extract_weight

# Building blocks of raw display strings: currency marks, digits, separators,
# multipliers and white space (including a no-break space).
PIECES = ["Rp", "rp", "IDR", " ", " ", ".", ",", "+", "-", "rb", "ribu", "jt", "juta",
          "terjual", "nego"] + [str(d) for d in range(10)]
raw_text = st.lists(st.sampled_from(PIECES), max_size=8).map("".join)
raw_json = st.one_of(
    raw_text.map(json.dumps),
    st.integers(min_value=-10**9, max_value=10**9).map(str),
    st.decimals(min_value=-10**6, max_value=10**6, places=2, allow_nan=False).map(str),
    st.none())
titles = st.lists(st.sampled_from(["Wafer", " ", "68", "1,5", "0.5", "g", "gr", "gram", "Kg",
                                   "ml", "L", "liter", "ltr", "x", "12", "lusin", "_", " "]),
                  max_size=8).map("".join)

SETTINGS = settings(max_examples=40, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(st.lists(titles, min_size=1, max_size=30))
def test_weights_match_restatement(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "t string")
    got = [r[0] for r in df.select(extract_weight(F.col("t"))).collect()]
    assert got == [ref.weight(v) for v in values]
