"""DuckDB SQL equivalents of the jobs in :mod:`millrace.plans.metrics`."""

from millrace.plans.inputs_sql import period_start

_SERIES_WINDOW = "window series as (partition by host_name, device order by sampled_at)"
_ELAPSED_MICROS = (
    "epoch_us(sampled_at) - epoch_us(lag(sampled_at) over series) as micros"
)


def counter_deltas(collector: str, counters: str, complete: bool = True) -> str:
    """Build a subquery for the deltas of ``counters`` and the ``micros`` elapsed since the previous sample."""
    counter_names = counters.split()
    not_null_filter = (
        " and ".join(f"{collector}.{name} is not null" for name in counter_names)
        if complete
        else "true"
    )
    delta_columns = ", ".join(
        f"({collector}.{name} - lag({collector}.{name}) over series)::hugeint as {name}"
        for name in counter_names
    )
    return f"""(
        select host_name, device, sampled_at, {_ELAPSED_MICROS}, {delta_columns}
        from (select distinct * from host_samples where collector = '{collector}' and {not_null_filter})
        {_SERIES_WINDOW})"""


def per_second(counter: str) -> str:
    return f"if({counter} >= 0, {counter} * 1000000 // micros, null)::bigint"


_CPU_TIME_COUNTERS = "time_user time_system time_idle time_nice time_iowait time_irq time_softirq time_steal"

CPU_USAGE = f"""
    select host_name, device, sampled_at,
        100 * (time_user - time_guest) / total as usage_user,
        100 * time_system / total as usage_system,
        100 * time_idle / total as usage_idle,
        100 * (time_nice - time_guest_nice) / total as usage_nice,
        100 * time_iowait / total as usage_iowait,
        100 * time_irq / total as usage_irq,
        100 * time_softirq / total as usage_softirq,
        100 * time_steal / total as usage_steal,
        100 * time_guest / total as usage_guest,
        100 * time_guest_nice / total as usage_guest_nice
    from (
        select *, {" + ".join(_CPU_TIME_COUNTERS.split())} as total
        from {counter_deltas("cpu", _CPU_TIME_COUNTERS + " time_guest time_guest_nice")}
    )
    where total > 0"""

NETWORK_RATES = f"""
    select host_name, device, sampled_at,
        {per_second("bytes_sent")} as bytes_sent_per_sec,
        {per_second("bytes_recv")} as bytes_recv_per_sec,
        {per_second("packets_sent")} as packets_sent_per_sec,
        {per_second("packets_recv")} as packets_recv_per_sec
    from {counter_deltas("net", "bytes_sent bytes_recv packets_sent packets_recv", complete=False)}"""

_DISK_COUNTERS = (
    "read_count write_count read_bytes write_bytes read_time write_time io_time"
)
_DISK_METRICS = {
    "reads_per_sec": per_second("read_count"),
    "writes_per_sec": per_second("write_count"),
    "read_bytes_per_sec": per_second("read_bytes"),
    "write_bytes_per_sec": per_second("write_bytes"),
    "io_util": "(io_time * 100000 // micros)::bigint",
    "read_await": "if(read_count = 0, 0, read_time / read_count)",
    "write_await": "if(write_count = 0, 0, write_time / write_count)",
    "io_await": "if(read_count + write_count = 0, 0, (read_time + write_time) / (read_count + write_count))",
}

DISK_IO_STATS = f"""
    select host_name, device, sampled_at,
        {", ".join(f"if(micros is null, 0, if(fell, null, {sql})) as {name}" for name, sql in _DISK_METRICS.items())}
    from (select *, least({", ".join(_DISK_COUNTERS.split())}) < 0 as fell from {counter_deltas("diskio", _DISK_COUNTERS)})"""

CAPACITY_USAGE = """
    select distinct host_name, collector, device, sampled_at,
        case collector
            when 'mem' then 100 * mem.used::double / nullif(mem.total, 0)
            when 'swap' then if(swap.total = 0, 0 * swap.used, 100 * swap.used::double / swap.total)
            else if(disk.used + disk.free = 0, 0, 100 * disk.used::double / (disk.used + disk.free))
        end as used_percent,
        if(collector = 'mem', 100 * mem.available::double / nullif(mem.total, 0), null) as available_percent
    from host_samples
    where collector in ('mem', 'swap') or (collector = 'disk' and disk.total <> 0)"""

FLEET_LOAD_PERIODS = f"""
    select host_name, {period_start("sampled_at", 300)} as period_start,
        avg(100 - usage_idle) as cpu_busy_avg,
        max(used_percent) filter (collector = 'mem') as mem_used_max,
        max(used_percent) filter (collector = 'disk') as disk_used_max,
        max(bytes_sent_per_sec) as net_sent_peak
    from (({CPU_USAGE}) union all by name ({NETWORK_RATES}) union all by name ({CAPACITY_USAGE}))
    group by 1, 2"""

DISK_FILL_FORECAST = """
    with points as (
        select distinct host_name, device, disk.free as free,
            (epoch_us(sampled_at) - min(epoch_us(sampled_at)) over series)::hugeint as x, disk.used::hugeint as y
        from host_samples
        where collector = 'disk' and disk.total > 0 and disk.used is not null and disk.free is not null
        window series as (partition by host_name, device)
    )
    select host_name, device, count(*) as samples,
        (count(*) * sum(x * y) - sum(x) * sum(y)) / (count(*) * sum(x * x) - sum(x) * sum(x)) * 3.6e9 as bytes_per_hour,
        arg_max(free, x) as last_free,
        if(bytes_per_hour > 0, last_free / bytes_per_hour, null) as hours_to_full
    from points group by 1, 2 having count(*) >= 2"""

_PROCESSES = "(select distinct * from process_samples)"

PROCESS_STATE_COUNTS = f"""
    select host_name, sampled_at,
        count(*) filter (letter = 'R') as running,
        count(*) filter (letter = 'S') as sleeping,
        count(*) filter (letter = 'D') as blocked,
        count(*) filter (letter = 'Z') as zombies,
        count(*) filter (letter = 'X') as dead,
        count(*) filter (letter in ('T', 't')) as stopped,
        count(*) filter (letter = 'W') as paging,
        count(*) filter (letter = 'I') as idle,
        count(*) - running - sleeping - blocked - zombies - dead - stopped - paging - idle as "unknown",
        count(*) as total,
        sum(coalesce(threads, 0))::bigint as total_threads
    from (select *, run_state[1] as letter from {_PROCESSES}) group by 1, 2"""

_TCP_COLUMNS = ", ".join(
    f"count(*) filter (s.proto is distinct from 'udp' and s.tcp_state = '{state.upper()}') as tcp_{state}"
    for state in (
        "established syn_sent syn_recv fin_wait1 fin_wait2 time_wait close close_wait last_ack listen closing none"
    ).split()
)

SOCKET_STATE_COUNTS = f"""
    select host_name, sampled_at, {_TCP_COLUMNS}, count(*) filter (s.proto = 'udp') as udp_socket
    from (select host_name, sampled_at, unnest(list_append(sockets, null)) as s from {_PROCESSES}) group by 1, 2"""

TOP_PROCESSES = f"""
    select host_name, sampled_at, pid, proc_name, cpu_percent, mem_percent,
        cpu_percent is not null and row_number() over (snap order by cpu_percent desc nulls last, pid) <= 10 as top_cpu,
        mem_percent is not null and row_number() over (snap order by mem_percent desc nulls last, pid) <= 10 as top_mem,
        coalesce(contains(proc_name, 'stored') or user_name = 'backup', false) as watched
    from {_PROCESSES}
    window snap as (partition by host_name, sampled_at)
    qualify top_cpu or top_mem or watched"""

PROCESS_TREE_TOTALS = f"""
    with recursive processes as {_PROCESSES},
    members as (
        select host_name, sampled_at, pid as root, pid from processes
        union
        select m.host_name, m.sampled_at, m.root, child.pid
        from members m join processes child
            on child.host_name = m.host_name and child.sampled_at = m.sampled_at and child.parent_pid = m.pid
    )
    select host_name, sampled_at, root as pid, count(*) as tree_size, sum(coalesce(threads, 0))::bigint as tree_threads,
        sum(coalesce(cpu_percent, 0)) as tree_cpu, sum(coalesce(mem_percent, 0)) as tree_mem
    from members join processes using (host_name, sampled_at, pid) group by 1, 2, 3"""

# Cloud data points with a non-null reading, with their dimensions concatenated into a single string.
CLOUD_READINGS = """(
    select *, coalesce(array_to_string(
        list_sort(list_distinct([d.dim_name || '=' || d.dim_value for d in dims])), ','), '') as dim_set
    from cloud_points where reading is not null)"""

_PERIOD_COLUMNS = ", ".join(
    f"{aggregate} filter (metric_name = '{metric}') as {metric.lower()}_{name}"
    for metric in ("CpuLoad", "NetIn")
    for name, aggregate in (
        ("average", "avg(reading)"),
        ("maximum", "max(reading)"),
        ("minimum", "min(reading)"),
        ("sum", "sum(reading)"),
        ("samplecount", "sum(1)"),
    )
)

CLOUD_METRIC_PERIODS = f"""
    select * replace (
        cpuload_samplecount::bigint as cpuload_samplecount, netin_samplecount::bigint as netin_samplecount)
    from (
        select dim_set, {period_start("measured_at", 300)} as period_start, {_PERIOD_COLUMNS}
        from {CLOUD_READINGS}
        where metric_space = 'Compute' and metric_name in ('CpuLoad', 'NetIn')
            and len([d for d in dims if d.dim_name = 'Instance' and d.dim_value is not null]) > 0
        group by 1, 2
    )"""

METRIC_ANOMALIES = f"""
    with points as {CLOUD_READINGS},
    baselines as (
        select metric_space, metric_name, dim_set,
            avg(reading) as baseline_mean, stddev_samp(reading) as baseline_stddev
        from points where measured_at < timestamptz '2024-03-01 00:00:00+00'
        group by all having count(*) >= 10 and count(distinct reading) > 1
    )
    select metric_space, metric_name, dim_set, measured_at, reading, baseline_mean, baseline_stddev,
        (reading - baseline_mean) / baseline_stddev as score
    from points join baselines using (metric_space, metric_name, dim_set)
    where measured_at >= timestamptz '2024-03-01 00:00:00+00' and abs(score) > 3"""
