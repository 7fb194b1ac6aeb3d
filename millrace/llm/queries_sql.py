"""DuckDB SQL equivalents of some of the corpus jobs, over the same tables."""

URL_VERDICTS = r"""
with rules(verdict, host, path) as (
    values ('allow', 'com', '/'), ('block', 'example.com', '/en/'), ('allow', 'www.example.com', '/en/'),
           ('block', 'net', '/es/'), ('block', 'net', '/fr/')),
located as (
    select page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') as host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) as path
    from pages)
select page_id, host, path, rule, coalesce(verdict, 'allow') as verdict
from located left join lateral (
    select rules.host || rules.path as rule, verdict
    from rules
    where ends_with('.' || located.host, '.' || rules.host) and starts_with(located.path, rules.path)
    order by length(rule) desc
    limit 1) on true
"""

EXACT_COPIES = r"""
with normalised as (
    select doc_id, length(coalesce(text, '')) as code_points,
           regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') as content
    from documents)
select doc_id,
       first_value(doc_id) over best_first as keep_id,
       count(*) over (partition by content) as group_size,
       row_number() over best_first = 1 as kept,
       sha256(content) as text_sha256
from normalised
window best_first as (partition by content order by code_points desc, doc_id nulls last)
"""

SIMILAR_DOCUMENTS = r"""
with recursive worded as materialized (
    select row_number() over () as place, doc_id,
           regexp_extract_all(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                              '[^\x20\x09-\x0D]+') as words
    from documents),
listed as (select place, len(words) as length, unnest(words) as word, generate_subscripts(words, 1) as nth from worded),
shingles as materialized (
    select distinct place,
           concat_ws(' ', word, lead(word, 1) over onward, lead(word, 2) over onward, lead(word, 3) over onward,
                     lead(word, 4) over onward) as shingle
    from listed
    window onward as (partition by place order by nth)
    qualify nth <= greatest(length - 4, 1)),
sizes as (select place, doc_id, count(shingle) as n_shingles from worded left join shingles using (place) group by all),
overlapping as (
    select one.place, other.place as partner, count(*) as common
    from shingles one join shingles other using (shingle)
    group by all),
links as materialized (
    select overlapping.place, partner
    from overlapping join sizes one using (place) join sizes other on other.place = partner
    where 100 * common >= 80 * (one.n_shingles + other.n_shingles - common)),
reached(place, reached_id) as (
    select place, doc_id from sizes
    union
    select partner, reached_id from reached join links using (place))
select doc_id, n_shingles, min(reached_id) as component_id
from sizes join reached using (place)
group by place, doc_id, n_shingles
"""

INFILLING_EXAMPLES = r"""
with drawn as (
    select doc_id, coalesce(text, '') as content, regexp_extract_all(content, '[A-Za-z]+|[^A-Za-z]') as tokens,
           len(tokens) as n, sha256(concat('1:', doc_id)) as digest,
           [('0x' || substr(digest, 8 * place + 1, 8))::bigint for place in range(4)] as draws
    from documents),
cut as (
    select doc_id, content, n,
           least(draws[1] % (n + 1), draws[2] % (n + 1)) as low,
           greatest(draws[1] % (n + 1), draws[2] % (n + 1)) as high,
           coalesce(array_to_string(tokens[1:low], ''), '') as head,
           coalesce(array_to_string(tokens[low + 1:high], ''), '') as middle,
           coalesce(array_to_string(tokens[high + 1:], ''), '') as tail,
           case when content = '' or regexp_matches(content, '<[PSM]>') or draws[3] % 100 >= 90 then 'plain'
                when draws[4] % 100 < 20 then 'spm' else 'psm' end as form
    from drawn)
select doc_id, n, form,
       if(form = 'plain', null, length(head)) as prefix_chars,
       if(form = 'plain', null, length(middle)) as middle_chars,
       sha256(case form when 'psm' then '<P>' || head || '<S>' || tail || '<M>' || middle
                        when 'spm' then '<S>' || tail || '<P>' || head || '<M>' || middle
                        else content end) as output_sha256,
       sha256(content) as restored_sha256
from cut
"""
