"""DuckDB reference queries for the jobs in :mod:`millrace.plans.web`."""

from millrace.plans.inputs_sql import ACCESS_REQUESTS, join_ip_ranges, trim

MASKED_LINES = r"""
    select file_path, line_no,
        replace(
            regexp_replace(
                regexp_replace(line_text, '(token|id)=[0-9]+', '\1=***', 'g'),
                '^([0-9]+\.[0-9]+\.[0-9]+)\.[0-9]+', '\1.0'),
            '.example', '.invalid') as masked_text
    from access_lines
    where contains(line_text, 'HTTP/1.') and not contains(line_text, 'GET /health')"""

ADDRESS_LOCATIONS = f"""
    with clients as (
        select file_path, line_no, split_part({trim("line_text")}, ' ', 1) as remote_addr
        from access_lines where remote_addr <> ''
    ), {join_ip_ranges("clients")}
    select file_path, line_no, remote_addr, ip_end is not null as found,
        if(found, coalesce(nullif(country, ''), 'N/A'), null) as country,
        if(found, coalesce(nullif(province, ''), 'N/A'), null) as province,
        if(found, coalesce(nullif(city, ''), 'N/A'), null) as city,
        if(found, coalesce(nullif(isp, ''), 'N/A'), null) as isp,
        country_code, latitude, longitude, district_code
    from located"""

COUNTRY_DAILY_TRAFFIC = f"""
    with {ACCESS_REQUESTS}, kept as (select distinct * from requests where day is not null), {join_ip_ranges("kept")}
    select if(ip_end is null, null, coalesce(nullif(country, ''), 'N/A')) as country, day,
        count(*) as requests,
        count(*) filter (status between 500 and 599) as server_errors,
        sum(coalesce(body_bytes_sent, 0))::bigint as body_bytes
    from located group by 1, 2"""

_USER_AGENT_CTES = f"""
    {ACCESS_REQUESTS},
    winners as (
        select agent, rule_kind, family_name, brand, '(?:' || regex_text || ')()()()()()' as padded
        from (select distinct agent from requests) join agent_rules on regexp_matches(agent, regex_text)
        qualify row_number() over (partition by agent, rule_kind order by rule_id) = 1
    ),
    found as (
        select agent, rule_kind, nullif(brand, '') as brand,
            nullif(replace(coalesce(family_name, '$1'), '$1', regexp_extract(agent, padded, 1)), '') as family,
            {", ".join(f"nullif(regexp_extract(agent, padded, {n}), '') as g{n}" for n in range(1, 6))}
        from winners
    ),
    recognised as (
        select r.file_path, r.line_no, r.day, r.remote_addr,
            if(a.agent is null, 'Other', a.family) as ua_family, a.g2 as ua_major, a.g3 as ua_minor, a.g4 as ua_patch,
            if(o.agent is null, 'Other', o.family) as os_family, o.g2 as os_major, o.g3 as os_minor, o.g4 as os_patch,
            o.g5 as os_patch_minor,
            if(d.agent is null, 'Other', d.family) as device_family, d.brand as device_brand, d.g1 as device_model
        from requests r
        left join found a on a.agent = r.agent and a.rule_kind = 'agent'
        left join found o on o.agent = r.agent and o.rule_kind = 'os'
        left join found d on d.agent = r.agent and d.rule_kind = 'device'
        where r.parsed
    )"""

USER_AGENTS = (
    f"with {_USER_AGENT_CTES} select * exclude (day, remote_addr) from recognised"
)

BROWSER_DAILY_SHARE = f"""
    with {_USER_AGENT_CTES}
    select day, ua_family, os_family, count(*) as requests, count(distinct remote_addr) as client_count,
        count(*) / sum(count(*)) over (partition by day) as share
    from (select distinct * from recognised where day is not null) group by 1, 2, 3"""

CLIENT_SESSIONS = f"""
    with {ACCESS_REQUESTS},
    gaps as (
        select *, epoch(time_local) - epoch(lag(time_local) over (partition by remote_addr order by time_local)) as idle
        from (select distinct * from requests where day is not null)
    ),
    visits as (
        select *, count(*) filter (idle >= 1800) over (partition by remote_addr order by time_local) as visit from gaps
    )
    select remote_addr, min(time_local) as started_at, max(time_local) as ended_at, count(*) as requests,
        sum(coalesce(bytes_sent, 0))::bigint as total_bytes
    from visits group by remote_addr, visit"""
