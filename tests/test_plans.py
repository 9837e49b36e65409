"""Physical plans: no all-pairs joins, no Python in the hot path, selectors reach the scan."""

import os

from queuelens.plans import jobs, summaries, waits


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_wait_plan_has_no_all_pairs_or_python(spark, data_root):
    df = waits.wait_time_by_slot(jobs.enriched(spark, os.path.join(data_root, "sf0.001")))
    plan = _plan(df)
    for node in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert node not in plan


def test_office_selector_reaches_the_scan(spark, data_root):
    e = jobs.enriched(spark, os.path.join(data_root, "sf0.001"))
    plan = _plan(summaries.office_daily_served(e.filter("office = 'x'")))
    assert "PushedFilters: [IsNotNull(office), EqualTo(office,x)]" in plan


def test_wait_selector_reaches_the_scan(spark, data_root):
    e = jobs.enriched(spark, os.path.join(data_root, "sf0.001"))
    plan = _plan(waits.wait_time_by_slot(e, office="x"))
    assert plan.count("PushedFilters: [IsNotNull(office), EqualTo(office,x)]") == plan.count("FileScan")


def test_summary_scans_only_needed_columns(spark, data_root):
    e = jobs.enriched(spark, os.path.join(data_root, "sf0.001"))
    plan = _plan(summaries.office_daily_queue_length(e))
    assert "ReadSchema: struct<office:string,date:string,status:int,open_counters:int,queue_length:int>" in plan


def test_selectors_filter_the_result_only(spark, data_root):
    e = jobs.enriched(spark, os.path.join(data_root, "sf0.001"))
    full = waits.wait_time_by_slot(e)
    one = full.select("office", "queue_id", "date").first()
    picked = waits.wait_time_by_slot(e, office=one.office, queue_id=one.queue_id, date=str(one.date))
    expected = full.filter((full.office == one.office) & (full.queue_id == one.queue_id) & (full.date == one.date))
    assert sorted(map(tuple, picked.collect())) == sorted(map(tuple, expected.collect()))


def test_numbering_shuffles_rows_once(spark, data_root):
    from queuelens.operators.numbering import number_states

    plan = _plan(number_states(jobs.enriched(spark, os.path.join(data_root, "sf0.001"))))
    assert plan.count("Exchange hashpartitioning") == 1 and "HashAggregate" not in plan


def test_wait_estimate_shuffles_rows_once(spark, data_root):
    plan = _plan(waits.wait_time_by_slot(jobs.enriched(spark, os.path.join(data_root, "sf0.001"))))
    assert plan.count("Exchange") == 1 and "Join" not in plan


def test_larger_tables_are_sorted_in_more_tasks(spark, scratch, monkeypatch):
    from queuelens.sources import tables

    spark.range(20000).write.parquet(f"{scratch}/a b={{1}}")
    rows = spark.read.parquet(f"{scratch}/a b={{1}}".replace("{", "\\{").replace("}", "\\}"))
    assert "hashpartitioning(id#" in _plan(tables.spread_by(rows, ["id"])) and "REPARTITION_BY_COL" in _plan(tables.spread_by(rows, ["id"]))
    monkeypatch.setattr(tables, "BYTES_PER_TASK", 2000)
    assert tables.spread_by(rows, ["id"]).rdd.getNumPartitions() > 8


def test_rows_per_task_stay_bounded_below_the_session_partitions(spark, data_root, monkeypatch):
    from queuelens.sources import tables

    raw = jobs.enriched(spark, os.path.join(data_root, "sf0.001"))
    monkeypatch.setattr(tables, "BYTES_PER_TASK", 500)
    partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "1000000")
    try:
        for job in (waits.served_per_counter_hour, waits.counter_resets, waits.poll_cadence_by_office):
            # Partitions of a fixed number are never merged into larger ones.
            assert "REPARTITION_BY_NUM" in _plan(job(raw)) and "REPARTITION_BY_COL" not in _plan(job(raw))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", partitions)


def test_letter_slots_stay_where_their_office_day_is(spark, data_root):
    plan = _plan(waits.wait_time_by_slot_letter(jobs.enriched(spark, os.path.join(data_root, "sf0.001"))))
    assert plan.count("Exchange") == 2 and "Join" not in plan


def test_a_queue_days_slots_are_listed_once_not_per_row(spark, data_root):
    df = jobs.enriched(spark, os.path.join(data_root, "sf0.001"))
    for plan in (_plan(waits.queue_day_wait_summary(waits.wait_time_by_slot(df))), _plan(waits.wait_by_queue_length(df))):
        assert not [line for line in plan.splitlines() if "Window [" in line and "collect_list" in line]


def test_file_order_lists_slots_once_too(spark, data_root):
    plan = _plan(jobs.wait_time_by_slot_file_order(spark, os.path.join(data_root, "sf0.001")))
    assert not [line for line in plan.splitlines() if "Window [" in line and "collect_list" in line]
    assert plan.count("Exchange") == 1
