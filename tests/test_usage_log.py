"""Usage-log parsing and reports on small lines built here (made-up subscribers and hosts)."""

from pyspark.sql import functions as F

from tessera.operators import traffic


def _lines(spark, lines):
    rows = [("f.log", i * 100, line) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "source_file string, byte_offset long, line string")


def _line(sub, up, down, status="200", ts="1709252374736 ", host="", cat=""):
    return "\t".join([ts, sub, "02-00-00-00-00-01:NET", "10.0.0.1", host, cat, "1", "2", up, down, status])


GOOD = [
    _line("13800000001", "100", "200"),
    _line("13800000002", "3000000000", "3000000000"),          # totals above 2^31
    _line("13800000001", "5", "0") + "\t\t\r",                   # trailing tabs and carriage return
    _line("13800000003", "7", "8", status="404"),
    _line(" 13800000001", "1", "1"),                             # leading space keeps a distinct subscriber
]
BAD = [
    "",                                                           # empty line
    "1709252374736 \t13800000009\tx\t10.0.0.1",                  # four fields
    _line("13800000004", "N/A", "1"),
    _line("13800000004", "1.5e3", "1"),
    _line("13800000004", "12 ", "1"),
    _line("13800000004", "0x1F", "1"),
    _line("", "1", "1"),                                          # empty subscriber
    _line("13800000004", str(1 << 62), "1"),                      # counter at the 2^62 limit
]


def test_report_keeps_every_good_line_and_orders_totals(spark):
    df = _lines(spark, GOOD + BAD)
    rows = traffic.report(df).collect()
    assert len(rows) == len(GOOD)
    assert rows[0]["total"] == 6_000_000_000
    totals = [r["total"] for r in rows]
    assert totals == sorted(totals, reverse=True)
    assert all(r["total"] == r["up"] + r["down"] for r in rows)


def test_rejects_plus_report_equal_input(spark):
    df = _lines(spark, GOOD + BAD + BAD[:2])
    rejected = traffic.rejected_lines(df).collect()
    assert len(rejected) + traffic.report(df).count() == df.count()
    assert {r["line"] for r in rejected} == set(BAD)


def test_totals_are_exact_per_subscriber_text(spark):
    df = _lines(spark, GOOD + BAD)
    got = {r["subscriber"]: (r["up"], r["down"], r["total"], r["lines"]) for r in traffic.totals(df).collect()}
    assert got["13800000001"] == (105, 200, 305, 2)
    assert got[" 13800000001"] == (1, 1, 2, 1)
    assert got["13800000002"] == (3_000_000_000, 3_000_000_000, 6_000_000_000, 1)


def test_top_subscribers_rank_ties_by_text(spark):
    df = _lines(spark, [_line("b", "1", "1"), _line("a", "1", "1"), _line("c", "5", "5")])
    got = [(r["rank"], r["subscriber"], r["total"]) for r in traffic.top_subscribers(df, 2).collect()]
    assert got == [(1, "c", 10), (2, "a", 2)]


def test_routes_use_decimal_remainder(spark):
    df = _lines(spark, [_line("13800000001", "1", "1"), _line("abc", "1", "1"), _line("9" * 45, "1", "1")])
    routed = {r["subscriber"]: r["route"] for r in traffic.with_route(traffic.usage_records(df)).collect()}
    assert routed == {"13800000001": 13800000001 % 6, "abc": 0, "9" * 45: int("9" * 45) % 6}


def test_status_labels(spark):
    df = _lines(spark, GOOD)
    got = {r["status_label"]: r["lines"] for r in traffic.status_counts(df).collect()}
    assert got == {"200": 4, "Error": 1}


def test_daily_totals_use_event_day(spark):
    late = _line("s1", "1", "2", ts="1709164800000 ")    # 2024-02-29T00:00:00Z
    bad_ts = _line("s1", "1", "2", ts="x ")
    df = _lines(spark, [late, bad_ts])
    got = {(str(r["day"]), r["lines"]) for r in traffic.daily_totals(df).collect()}
    assert got == {("2024-02-29", 1), ("None", 1)}


def test_parse_plan_stays_in_the_jvm(spark):
    df = _lines(spark, GOOD)
    plan = traffic.totals(df)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "BatchEvalPython" not in plan
    assert "HashAggregate" in plan


def test_line_count_of_empty_input(spark):
    df = _lines(spark, []).where(F.lit(False))
    row = traffic.line_count(df).first()
    assert (row["lines"], row["non_empty"]) == (0, False)


def test_flow_report_order_and_reject_law(spark, small_dir):
    from tessera.plans import flow

    rows = [tuple(r) for r in flow.flow_report(spark, small_dir).collect()]
    keys = [(-t, s, u) for s, u, d, t in rows]
    assert keys == sorted(keys)
    assert all(t == u + d for s, u, d, t in rows)
    lines = flow.flow_lines(spark, small_dir).count()
    assert len(rows) + flow.flow_reject_lines(spark, small_dir).count() == lines


def test_totals_law(spark, small_dir):
    from tessera.plans import flow

    totals = flow.flow_totals(spark, small_dir).collect()
    report = flow.flow_report(spark, small_dir).count()
    assert sum(r["lines"] for r in totals) == report
