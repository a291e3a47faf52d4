"""Weeks of the observation stream close once, on time and also after a restart."""

import datetime

from pasarlens.streaming.feeds import read_file_stream, read_weekly, stream_weekly_demand

SCHEMA = "product_url string, observed_at timestamp_ntz, ingested_at timestamp_ntz, subcategory string, sold_count long"


def at(day, hour=0):
    return datetime.datetime(2026, 1, 5) + datetime.timedelta(days=day, hours=hour)  # a Monday


def test_weeks_close_once_and_late_rows_are_dropped(spark, tmp_path):
    def land(*rows):
        spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("append").parquet(f"{tmp_path}/landing")
        stream = read_file_stream(spark, f"{tmp_path}/landing", spark.createDataFrame([], SCHEMA).schema)
        query = stream_weekly_demand(stream, str(tmp_path), f"{tmp_path}/checkpoint")
        weeks = sorted(tuple(r) for r in read_weekly(spark, str(tmp_path)).collect())
        states = [op["numRowsTotal"] for op in query.recentProgress[-1]["stateOperators"]] if query.recentProgress else []
        return weeks, states

    first, second = at(0).date(), at(7).date()
    weeks, _ = land(("a", at(0), at(0, 1), "candy", 5), ("a", at(6), at(6, 1), "candy", 7), ("b", at(3), at(3), "snacks", 1),
                    (None, at(3), at(3), "snacks", 2))
    assert weeks == []
    # On time until two days after the week's end.
    weeks, _ = land(("c", at(6), at(9), "candy", 10), ("a", at(8), at(8), "candy", 100))
    assert weeks == []
    weeks, _ = land(("b", at(9), at(9, 1), "snacks", None), ("c", at(6, 1), at(9, 2), "candy", 999))
    assert weeks == [(first, "candy", 17, 2), (first, "snacks", 3, 2)]
    # Late for the closed week; then a bare tick closes the last one and empties the state.
    weeks, _ = land(("d", at(1), at(12), "candy", 50))
    assert len(weeks) == 2
    weeks, states = land((None, None, at(30), None, None))
    assert weeks == [(first, "candy", 17, 2), (first, "snacks", 3, 2), (second, "candy", 100, 1), (second, "snacks", None, 1)]
    assert sum(states) <= 1  # the tick itself
