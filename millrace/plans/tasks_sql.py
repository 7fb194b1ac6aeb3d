"""DuckDB reference queries for the jobs in :mod:`millrace.plans.tasks`."""

RESHAPED_RECORDS = """
    select task_id, t.requester.contact.mail as mail,
        {'tier': coalesce(service, t.requester.tier),
         'contact': {'desk': coalesce(t.requester.contact.desk, 'unassigned')}} as requester
    from transfer_tasks t
    where coalesce(t.requester.contact.mail, service, t.requester.tier, t.requester.contact.desk) is not null"""

FILTERED_RECORDS = """
    select task_id, task_state, title, requester.contact.mail as mail
    from transfer_tasks
    where (requester.login is not null or account_id is not null)
        and not regexp_matches(concat_ws(' ', title, requester.contact.mail), 'test[./]')
        and regexp_matches(task_state, '^(done|failed)')"""

QUOTA_KEYS = r"""
    select task_id,
        if(good, concat(array_to_string(list_reverse(string_split(requester.login, '')), ''), ':',
                        (try_cast(size_text as hugeint) + 1023) // 1024), null) as result,
        if(good, null, 'bad size') as result_error
    from (select *, regexp_full_match(size_text, '\d{1,18}') as good from transfer_tasks)"""

DECODED_FIELDS = """
    select task_id, n_name as nation_name, coalesce(n_name, nation_code) as nation_or_code,
        (low // 16777216) || '.' || (low // 65536 % 256) || '.' || (low // 256 % 256) || '.' || (low % 256) as client_ip
    from (select *, client_ip_num & 4294967295 as low from transfer_tasks)
    left join nation on nation_code = n_nationkey::varchar"""

SPREAD_TIMES = """
    select task_id, service, updated_at,
        try_cast(whole_second * 1000000000 - 1
            + row_number() over (partition by service, whole_second order by updated_at, task_id) as bigint) as time_ns
    from (select *, epoch(date_trunc('second', updated_at))::hugeint as whole_second from transfer_tasks)"""
