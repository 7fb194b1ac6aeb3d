"""Usage, rate and forecast jobs for host, process, network device and cloud service metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, expr, lit, max_by, zeroifnull

from millrace.functions.columns import Instant, timestamp_or_now
from millrace.functions.times import period_start
from millrace.operators import counters, processes, snmp, trends
from millrace.operators.aggregates import dim_set, period_stats
from millrace.operators.errors import observe_error_counts, track_errors
from millrace.operators.lookups import inherit_tags
from millrace.operators.ordered import Ordering
from millrace.operators.trees import tree_totals
from millrace.plans.output import Output
from millrace.sources.tables import read_table

SERIES_ORDERING = Ordering.by_time(("host_name", "device"), "sampled_at")
SNAPSHOT_KEY = ("host_name", "sampled_at")
NET_COUNTERS = ("bytes_sent", "bytes_recv", "packets_sent", "packets_recv")

_SWITCH_OID = ".1.3.6.1.4.1.32473"
DEVICE_FIELDS = (
    snmp.Field("device_name", f"{_SWITCH_OID}.1.1.0"),
    snmp.Field("site", f"{_SWITCH_OID}.1.2.0"),
)
PORT_FIELDS = (
    snmp.Field("port_name", f"{_SWITCH_OID}.2.1.1"),
    snmp.Field("mac", f"{_SWITCH_OID}.2.1.2", "hwaddr"),
    snmp.Field("address", f"{_SWITCH_OID}.2.1.3", "ipaddr"),
    snmp.Field("temperature", f"{_SWITCH_OID}.2.1.4", "float(1)"),
    snmp.Field("in_octets", f"{_SWITCH_OID}.2.1.10", "int"),
    snmp.Field("out_octets", f"{_SWITCH_OID}.2.1.11", "int"),
)


# --- hosts ---


def _read_host_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "host_samples")


def get_collector_samples(
    samples_df: DataFrame, collector: str, *fields: str
) -> DataFrame:
    """Return one collector's deduplicated samples, with its ``fields`` (default: all) as top-level columns."""
    field_paths = (f"{collector}.{name}" for name in fields or ["*"])
    return (
        samples_df.filter(col("collector") == collector)
        .select(*SERIES_ORDERING.keys, *SERIES_ORDERING.by, *field_paths)
        .distinct()
    )


def cpu_usage(
    spark: SparkSession, data_dir: str, errors: Observation | str = "fallen_cpu_totals"
) -> DataFrame:
    """Compute usage percentages per CPU, mode and interval. Decreases in total CPU time are counted in ``errors``."""
    usage_df = counters.cpu_usage(
        track_errors(get_collector_samples(_read_host_samples(spark, data_dir), "cpu")),
        SERIES_ORDERING,
    )
    return observe_error_counts(usage_df, errors).filter("usage_idle is not null")


def network_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute bytes and packets per second for each interface."""
    return counters.counter_rates(
        get_collector_samples(_read_host_samples(spark, data_dir), "net"),
        SERIES_ORDERING,
        NET_COUNTERS,
    )


def disk_io_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute I/O rates, utilisation and wait times for each disk."""
    return counters.disk_io_stats(
        get_collector_samples(_read_host_samples(spark, data_dir), "diskio"),
        SERIES_ORDERING,
    )


def capacity_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute memory, swap and file system utilisation for each sample."""
    keys = ["host_name", "collector", "device", "sampled_at"]
    return counters.capacity_usage(_read_host_samples(spark, data_dir), keys).distinct()


def fleet_load_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate mean CPU load and peak memory, disk and network usage per host and five-minute window."""
    samples_df = _read_host_samples(spark, data_dir)
    cpu_df = counters.cpu_usage(
        get_collector_samples(samples_df, "cpu"), SERIES_ORDERING
    )
    net_df = counters.counter_rates(
        get_collector_samples(samples_df, "net", "bytes_sent"),
        SERIES_ORDERING,
        ["bytes_sent"],
    )
    capacity_df = counters.capacity_usage(
        samples_df, ["host_name", "collector", "sampled_at"]
    )
    metrics_df = cpu_df.unionByName(net_df, allowMissingColumns=True).unionByName(
        capacity_df, allowMissingColumns=True
    )
    return metrics_df.groupBy(
        "host_name", period_start("sampled_at", 300).alias("period_start")
    ).agg(
        expr("avg(100 - usage_idle) as cpu_busy_avg"),
        expr("max(used_percent) filter (where collector = 'mem') as mem_used_max"),
        expr("max(used_percent) filter (where collector = 'disk') as disk_used_max"),
        expr("max(bytes_sent_per_sec) as net_sent_peak"),
    )


def disk_fill_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each file system's hourly growth and, if it is positive, the hours until the file system is full."""
    disks_df = (
        get_collector_samples(_read_host_samples(spark, data_dir), "disk")
        .filter("total > 0")
        .dropna(subset=["used", "free"])
    )
    last_free = max_by("free", "sampled_at").alias("last_free")
    growth_df = trends.growth_per_hour(
        disks_df, SERIES_ORDERING.keys, "sampled_at", "used", extra=[last_free]
    )
    return growth_df.filter("samples >= 2").selectExpr(
        *SERIES_ORDERING.keys,
        "samples",
        "slope as bytes_per_hour",
        "last_free",
        "if(slope > 0, last_free / slope, null) as hours_to_full",
    )


# --- processes ---


def _read_process_samples(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    return (
        read_table(spark, data_dir, "process_samples")
        .select(*SNAPSHOT_KEY, "pid", *columns)
        .distinct()
    )


def process_state_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count processes by run state for each snapshot."""
    return processes.count_run_states(
        _read_process_samples(spark, data_dir, "run_state", "threads"), SNAPSHOT_KEY
    )


def socket_state_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count TCP connections by state, plus UDP sockets, for each snapshot."""
    return processes.count_socket_states(
        _read_process_samples(spark, data_dir, "sockets"), SNAPSHOT_KEY
    )


def top_processes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each snapshot's top ten processes by CPU and by memory, plus storage daemons and backup processes."""
    processes_df = _read_process_samples(
        spark, data_dir, "proc_name", "user_name", "cpu_percent", "mem_percent"
    )
    return processes.top_processes(
        processes_df, SNAPSHOT_KEY, names=["stored"], users=["backup"]
    )


def process_tree_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the process count, threads, CPU and memory over each process and all its descendants."""
    measures = {
        "tree_size": lit(1).cast("long"),
        "tree_threads": zeroifnull("threads").cast("long"),
        "tree_cpu": zeroifnull("cpu_percent"),
        "tree_mem": zeroifnull("mem_percent"),
    }
    processes_df = _read_process_samples(
        spark, data_dir, "parent_pid", "threads", "cpu_percent", "mem_percent"
    )
    return tree_totals(
        processes_df.withColumns(measures),
        SNAPSHOT_KEY,
        "pid",
        "parent_pid",
        list(measures),
    )


# --- network devices and cloud services ---


def snmp_port_table(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build and save the ``ports`` table: one typed row per switch port and poll, with the switch name and site."""
    walks_df = read_table(spark, data_dir, "snmp_walks")
    poll_keys = ["agent_host", "polled_at"]
    tag_columns = [field.name for field in DEVICE_FIELDS]
    ports_df = snmp.pivot_walk(walks_df, poll_keys, PORT_FIELDS, index="port_index")
    tagged_df = inherit_tags(
        ports_df,
        snmp.pivot_scalars(walks_df, poll_keys, DEVICE_FIELDS),
        poll_keys,
        tag_columns,
    )
    result_df = tagged_df.select(
        *poll_keys, "port_index", *tag_columns, *(field.name for field in PORT_FIELDS)
    )
    return Output.at(spark, output).save(result_df, "ports")


def cloud_metric_periods(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Aggregate instance CPU load and inbound traffic over five-minute windows and save them as ``statistics``."""
    points_df = read_table(spark, data_dir, "cloud_points").filter(
        "metric_space = 'Compute'"
    )
    stats_df = period_stats(
        points_df,
        ["CpuLoad", "NetIn"],
        dimensions={"Instance": "*"},
        period_seconds=300,
    )
    return Output.at(spark, output).save(stats_df, "statistics")


def metric_anomalies(
    spark: SparkSession, data_dir: str, since: Instant = "2024-03-01"
) -> DataFrame:
    """Find cloud readings at or after ``since`` that are over three standard deviations from the prior series mean."""
    series_keys = ["metric_space", "metric_name", "dim_set"]
    points_df = read_table(spark, data_dir, "cloud_points").filter(
        "reading is not null"
    )
    points_df = points_df.withColumn("dim_set", dim_set()).select(
        *series_keys, "measured_at", "reading"
    )
    is_recent = col("measured_at") >= timestamp_or_now(since)
    return trends.flag_outliers(
        points_df.filter(~is_recent),
        points_df.filter(is_recent),
        series_keys,
        "reading",
    )
