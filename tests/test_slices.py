"""Ordered jobs on keys that are split into slices, against plain Python over rows built here."""

import datetime
import random
from tessera.plans import cells, notes

DAY_MS = 86_400_000
date = lambda ms: datetime.date(1970, 1, 1) + datetime.timedelta(ms // DAY_MS)


def test_setting_effects_with_unusable_statistics(spark):
    nan, inf = float("nan"), float("inf")
    stats = [(1, 5, 10.0, 1.0), (1, 5, 10.0, 1.0), (1, 6, nan, 1.0), (1, 7, 30.0, None), (1, 8, inf, 2.0), (1, 9, 30.0, 3.0), (1, 20, 0.0, 0.0), (1, 1, 1.0, 1.0)]
    settings = [(1, 1, 5, "a", 1.0), (2, 1, 9, "b", None), (3, 1, 9, "c", None), (4, 1, 10, "d", 2.0), (5, 1, 20, "e", 2.0), (6, 2, 5, "f", 2.0)]
    got = cells.setting_effects(spark.createDataFrame(stats, "cell_id long, day long, calls double, drops double"),
                                spark.createDataFrame(settings, "version long, cell_id long, day long, band string, tilt double"))
    assert sorted((r.cell_id, r.from_day, r.band, r.days, r.drop_rate, r.previous_drop_rate) for r in got.collect()) == [
        (1, 5, "a", 1, 0.1, None), (1, 9, "c", 1, 0.1, 0.1), (1, 10, "d", 0, None, 0.1), (1, 20, "e", 1, None, None), (2, 5, "f", 0, None, None)]


def test_common_words_of_the_index_stay_in_place(spark, tmp_path):
    lines = spark.createDataFrame([("p", i, f"the  w{i} w{i} {'' if i % 2 else 'odd'} ") for i in range(40)] + [("p", 99, "")], "path string, line_no long, value string")
    index = notes.search_index(spark, lines, str(tmp_path / "index"))
    assert {(r.word, r["count"], round(r.weight, 6)) for r in index.where("line_no = 1").collect()} == {("the", 1, 0.024693), ("w1", 2, 7.427144)}
    plan = index._jdf.queryExecution().optimizedPlan().toString()
    assert "strategy=broadcast" in plan
