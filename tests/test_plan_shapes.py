"""Check physical plan properties that matter at scale but are not evident from results on small datasets."""

import re

import pytest

from millrace.plans import metrics, services, tasks
from tests.support import get_physical_plan


@pytest.mark.parametrize(
    "job",
    [
        services.lenient_delimited_parse,
        services.json_cell_flatten,
        services.custom_pattern_parse,
        tasks.record_reshape,
        tasks.url_params,
        tasks.time_normalize,
        tasks.oversized_record_split,
    ],
)
def test_row_level_jobs_avoid_shuffles_and_python_udfs(spark, small_dir, job):
    assert not re.search(
        "Exchange|Python|Arrow", get_physical_plan(job(spark, small_dir))
    )


@pytest.mark.parametrize(
    "job",
    [
        tasks.spread_equal_times,
        metrics.fleet_load_periods,
        metrics.metric_anomalies,
    ],
)
def test_keyed_jobs_avoid_single_partition_stages_nested_loop_joins_and_python_udfs(
    spark, small_dir, job
):
    assert not re.search(
        "SinglePartition|NestedLoop|Cartesian|Python|Arrow",
        get_physical_plan(job(spark, small_dir)),
    )


@pytest.mark.parametrize("job", [metrics.network_rates, services.java_trace_parse])
def test_block_summaries_reuse_a_single_scan_and_shuffle(spark, small_dir, job):
    result_df = job(spark, small_dir)
    result_df.collect()
    assert get_physical_plan(result_df).count("FileScan") == 1
    assert (
        len(
            re.findall(r"- Exchange .*REPARTITION_BY_COL", get_physical_plan(result_df))
        )
        == 1
    )


def test_top_processes_applies_window_group_limit_before_shuffle(spark, small_dir):
    assert (
        len(
            re.findall(
                "WindowGroupLimit.*Partial",
                get_physical_plan(metrics.top_processes(spark, small_dir)),
            )
        )
        == 2
    )


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, small_dir):
    plan = get_physical_plan(services.web_log_parse(spark, small_dir))
    assert (
        "EqualTo(log_kind,web)" in plan
        and "read_at" not in plan
        and "host_name" not in plan
    )
