"""DuckDB SQL equivalents of the jobs in :mod:`millrace.plans.monitoring`."""

from millrace.plans.inputs_sql import ACCESS_REQUESTS, join_ip_ranges, period_start
from millrace.plans.metrics_sql import counter_deltas, per_second

STAGE_STATS = f"""
    with {ACCESS_REQUESTS}, {join_ip_ranges("requests")},
    outcomes as (
        select *, 'parse' as stage, parsed as ok, text as input from located
        union all select *, 'locate', if(parsed, ip_end is not null, null), remote_addr from located
        union all select *, 'send', true, null from located
    )
    select host_name, stage, count(*) filter (ok) as successes, count(*) filter (not ok) as errors,
        last(input order by read_at, file_path, line_no) filter (not ok) as last_bad_input
    from outcomes group by 1, 2"""

BATCH_AUDIT = f"""
    with {ACCESS_REQUESTS},
    batches as (
        select host_name, {period_start("read_at", 60)} as batch_start, count(*) as read_lines,
            sum(strlen(line_text))::bigint as read_bytes, count(*) filter (parsed) as sent_lines
        from (select distinct * from requests) group by 1, 2
    )
    select *,
        (sum(read_bytes) over (partition by host_name order by batch_start desc) - read_bytes)::bigint as lag_bytes
    from batches"""

THROUGHPUT_TREND = f"""
    select *, ['down', 'stable', 'up'][
        2 + sign(speed - coalesce(lag(speed) over (partition by host_name, device order by sampled_at), 0))] as trend
    from (
        select host_name, device, sampled_at, {per_second("sent_lines")} as speed
        from {counter_deltas("shipper", "sent_lines")}
    )"""

ERROR_HISTORY = """
    with errors as (
        select distinct host_name, device, sampled_at, send_error, upper(lower(send_error)) as text,
            nullif(upper(lower(regexp_extract(send_error, 'ErrorMessage=[^:]*'))), '') as code
        from host_samples where collector = 'shipper' and send_error is not null
    ),
    marked as (
        select *, not coalesce(text = lag(text) over job or code = lag(code) over job, false) as opens
        from errors window job as (partition by host_name, device order by sampled_at)
    ),
    numbered as (
        select *, sum(opens::int) over (partition by host_name, device order by sampled_at) as entry from marked
    )
    select host_name, device, (row_number() over (partition by host_name, device order by entry desc))::int as recency,
        arg_min(send_error, sampled_at) as error_text, count(*) as occurrences, max(sampled_at) as last_at
    from numbered group by host_name, device, entry
    qualify recency <= 100"""

CONSUMER_LAG = """
    select topic, count(*) as partitions, count(*) filter (unread > 0) as lagging_partitions,
        sum(unread)::bigint as backlog
    from (
        select topic, max(msg_offset) - coalesce(
            max(msg_offset) filter (fetched_at < timestamptz '2024-03-01 00:00:00+00'), -1) as unread
        from topic_messages where produced_at < timestamptz '2024-03-01 00:00:00+00'
        group by topic, partition_no
    )
    group by topic"""

PROBE_VERDICTS = """
    with judged as (
        select distinct *, case
            when coalesce(status_code, -1) <> expect_code
                then 'return status code is: ' || coalesce(status_code, -1) || ', expect: ' || expect_code
            when not contains(coalesce(body_text, ''), expect_text) then 'don''t contain: ' || expect_text
        end as failure
        from probe_steps
    ),
    counted as (
        select * from judged
        qualify count(failure) over (
            partition by run_id order by step_no rows between unbounded preceding and 1 preceding) = 0
    )
    select run_id, arg_min(check_name, step_no) as check_name, (count(failure) = 0)::int as state,
        max(step_no) filter (failure is not null) as failed_step, coalesce(max(failure), '') as reason,
        sum(coalesce(elapsed_ms, 0))::bigint as total_ms
    from counted group by run_id"""
