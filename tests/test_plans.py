"""Physical plans: filters reach the scan, only needed columns are read, native jobs stay in the JVM."""

from tessera.plans import cells, flow, person, pings, tasks


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_equality_filter_is_pushed_to_the_scan(spark, small_dir):
    plan = _plan(tasks.task_failed_runs(spark, small_dir))
    assert "PushedFilters: [IsNotNull(status), EqualTo(status,FAILED)]" in plan


def test_usage_jobs_read_only_the_line_column(spark, small_dir):
    for job in (flow.flow_top_subscribers, flow.flow_daily_totals, flow.flow_status_recode):
        plan = _plan(job(spark, small_dir))
        assert "ReadSchema: struct<line:string>" in plan
        assert "Python" not in plan


def test_native_jobs_have_no_python_step_or_cartesian_product(spark, small_dir):
    jobs = [cells.cell_asof_settings, cells.cell_demean, cells.cell_reindex, pings.ping_density,
            person.person_incremental, person.person_range, tasks.task_daily_report]
    for job in jobs:
        plan = _plan(job(spark, small_dir))
        assert "Python" not in plan and "ArrowEval" not in plan, job.__name__
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan, job.__name__


def test_aggregations_combine_before_the_shuffle(spark, small_dir):
    plan = _plan(person.person_incremental(spark, small_dir))
    # A partial aggregate below the exchange keeps a hot key from reaching one task whole.
    assert plan.count("SortAggregate") + plan.count("HashAggregate") >= 2


def test_command_line_lists_and_runs_jobs(spark, small_dir, capsys):
    from tessera.__main__ import main

    assert main(["list"]) == 0
    assert "flow_report" in capsys.readouterr().out.split()
    assert main(["run", "settings_max_version", small_dir]) == 0
    assert capsys.readouterr().out.strip() == "1"
