"""Reference SQL (DuckDB dialect) stating what the counter jobs return.

Written as plain relational steps - unnest the parts with their positions,
join counters to the catalog on either spelling, take the smallest arrival
per fact key - so that they check the Spark plan's row-local, higher-order
formulation independently.  Loading jobs are compared on what the load
stores (statuses, dimensions, errors without their load time, fact values).
"""

_PARSED = r"""
parsed as (
  select arrival_seq, host_name, header, "values",
         list_transform(string_split(replace(translate(replace(header, '\\', ''), '\ ."', '/__'),
                                             '/min', '_min'), ','), lambda x: trim(x)) as hp,
         list_transform(string_split(replace("values", '"', ''), ','), lambda x: trim(x)) as vp
  from counter_samples
),
ident as (
  select *, len(hp) = len(vp) as arity_ok,
         coalesce(regexp_split_to_array(hp[2], '/+')[-3], 'unknown') as server_name,
         coalesce(host_name, 'unknown') as host_key,
         cast(try_strptime(left(vp[1], 17) || '00', '%m/%d/%Y %H:%M:%S') as timestamp)
           as date_time_key
  from parsed
)"""

_COUNTERS = r"""
ctr0 as (
  select arrival_seq, hp, vp, unnest(generate_series(1, len(hp))) as pos
  from ident where arity_ok
),
ctr as (
  select arrival_seq, pos as position,
         coalesce(regexp_split_to_array(hp[pos], '/+')[-2], '') || '/'
           || regexp_split_to_array(hp[pos], '/+')[-1] as counter_name,
         vp[pos] as value_text
  from ctr0
)"""

_NUMERIC = "regexp_full_match({v}, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?')"


def _value(v: str) -> str:
    return f"case when {_NUMERIC.format(v=v)} then cast({v} as double) end"


def _bad(v: str) -> str:
    return f"not ({v} = 'NULL' or {_NUMERIC.format(v=v)})"


_MATCHED = """
matched as (
  select distinct c.arrival_seq, c.position, e.table_name, e.field_name, c.value_text
  from ctr c join etl_fields e
    on e.field_description = c.counter_name
    or replace(e.field_description, ' ', '_') = c.counter_name
)"""

_STATUS = f"""
flags as (
  select arrival_seq,
         bool_or({_bad('value_text')}) as bad_value,
         count(*) as n_matched
  from matched group by arrival_seq
),
amb as (
  select distinct arrival_seq from matched
  group by arrival_seq, table_name, field_name having count(distinct position) > 1
),
pre as (
  select i.arrival_seq, i.date_time_key, i.server_name, i.host_key,
         case when not i.arity_ok then 'incorrect counts of headers and values'
              when i.date_time_key is null then 'bad_timestamp'
              when coalesce(f.bad_value, false) then 'bad_value'
              when a.arrival_seq is not null then 'ambiguous_counter' end as pre_status,
         coalesce(f.n_matched, 0) > 0 as has_match
  from ident i left join flags f using (arrival_seq) left join amb a using (arrival_seq)
),
cand as (
  select distinct p.arrival_seq, m.table_name, p.date_time_key, p.server_name,
         p.host_key as host_name
  from pre p join matched m using (arrival_seq)
  where p.pre_status is null
),
win as (
  select table_name, date_time_key, server_name, host_name, min(arrival_seq) as arrival_seq,
         count(*) - 1 as rejected
  from cand group by all
),
dups as (
  select distinct c.arrival_seq from cand c
  join win w using (table_name, date_time_key, server_name, host_name)
  where c.arrival_seq <> w.arrival_seq
),
status as (
  select p.arrival_seq,
         coalesce(p.pre_status, case when d.arrival_seq is not null then 'duplicate key' end, 'ok')
           as status
  from pre p left join dups d using (arrival_seq)
)"""

_ALL = "with " + ",".join([_PARSED, _COUNTERS, _MATCHED, _STATUS]) + "\n"

CLEAN_COUNTER_LINES_SQL = r"""
select arrival_seq,
       translate(replace(header, '\\', ''), '\ ."', '/__') as clean_header,
       replace("values", '"', '') as clean_values
from counter_samples
"""

PARSE_COUNTER_SAMPLES_SQL = "with " + _PARSED + """
select arrival_seq, hp as header_parts, vp as value_parts, len(hp) = len(vp) as arity_ok
from parsed
"""

SAMPLE_IDENTITY_SQL = "with " + _PARSED + """
select arrival_seq, server_name, host_key as host_name from ident
"""

ZIP_COUNTERS_SQL = "with " + _PARSED + "," + _COUNTERS + f"""
select arrival_seq, cast(position as integer) as position, counter_name, value_text,
       {_value('value_text')} as value
from ctr
"""

SAMPLE_TIME_KEYS_SQL = "with " + _PARSED + """
select arrival_seq, date_time_key,
       date_trunc('hour', date_time_key) as date_time_hour_key,
       date_trunc('day', date_time_key) as date_time_day_key,
       date_trunc('month', date_time_key) as date_time_month_key,
       strftime(date_time_key, '%Y-%m-%d %H:%M') as label_yyyy_mm_dd_hh_mm,
       strftime(date_time_key, '%Y-%m-%d %H') as label_yyyy_mm_dd_hh,
       strftime(date_time_key, '%Y-%m-%d') as label_yyyy_mm_dd,
       strftime(date_time_key, '%Y-%m') as label_yyyy_mm
from ident
"""

MATCH_CATALOG_SQL = _ALL + """
select arrival_seq, cast(position as integer) as position, table_name, field_name, value_text
from matched
"""

COUNTER_ETL_SQL = _ALL + "select arrival_seq, status from status"

REJECT_DUPLICATES_SQL = _ALL + """
select table_name, date_time_key, server_name, host_name, arrival_seq, rejected from win
"""

INGEST_STATUS_SUMMARY_SQL = _ALL + """
select i.server_name, i.host_key as host_name, s.status, count(*) as samples,
       min(s.arrival_seq) as first_arrival, max(s.arrival_seq) as last_arrival
from status s join ident i using (arrival_seq)
group by all
"""

TIME_DIMENSION_SQL = _ALL + """
select distinct date_time_key,
       date_trunc('hour', date_time_key) as date_time_hour_key,
       date_trunc('day', date_time_key) as date_time_day_key,
       date_trunc('month', date_time_key) as date_time_month_key,
       strftime(date_time_key, '%Y-%m-%d %H:%M') as label_yyyy_mm_dd_hh_mm,
       strftime(date_time_key, '%Y-%m-%d %H') as label_yyyy_mm_dd_hh,
       strftime(date_time_key, '%Y-%m-%d') as label_yyyy_mm_dd,
       strftime(date_time_key, '%Y-%m') as label_yyyy_mm
from cand
"""

HOST_DIMENSION_SQL = _ALL + "select distinct server_name, host_name from cand"

COUNTER_ERRORS_SQL = _ALL + """
select i.host_name as host, s.status as error_code,
       '"' || i.header || '"|"' || i."values" || '"' as error_message
from status s join ident i using (arrival_seq)
where s.status in ('bad_timestamp', 'bad_value', 'ambiguous_counter')
"""

COUNTER_FACT_ROWS_SQL = _ALL + f"""
select distinct w.table_name, w.date_time_key, w.server_name, w.host_name, m.field_name,
       {_value('m.value_text')} as value
from win w join matched m on m.arrival_seq = w.arrival_seq and m.table_name = w.table_name
"""

PIVOT_COUNTERS_SQL = _ALL + f"""
select c.arrival_seq, c.table_name, c.date_time_key, c.server_name, c.host_name,
       map_from_entries(list(distinct {{'k': m.field_name, 'v': {_value('m.value_text')}}}))
         as metrics
from cand c join matched m on m.arrival_seq = c.arrival_seq and m.table_name = c.table_name
group by all
"""

TARGET_TABLES_SQL = """
select table_name, count(distinct field_name) as fields,
       count(distinct case when field_agg_name is not null and field_agg_name <> 'NULL'
                           then field_agg_name end) as derived_fields
from etl_fields group by table_name
"""

DERIVED_FIELD_SPECS_SQL = """
select table_name, field_name, field_agg_name, field_agg_formula, field_agg_kind
from etl_fields
where field_agg_name is not null and field_agg_name <> 'NULL'
"""

VALIDATE_CATALOG_SQL = """
with d as (select *, field_agg_name is not null and field_agg_name <> 'NULL' as derived
           from etl_fields),
p as (
  select table_name, field_name, 'bad_identifier' as problem from d
  where not regexp_full_match(table_name, '[a-z_][a-z0-9_]*')
     or not regexp_full_match(field_name, '[a-z_][a-z0-9_]*')
     or (derived and not regexp_full_match(field_agg_name, '[a-z_][a-z0-9_]*'))
  union select table_name, field_name, 'never_matches' from d
  where contains(field_description, '.') or ends_with(field_description, ' ')
  union select table_name, field_name, 'missing_kind' from d
  where derived and (field_agg_kind is null
                     or field_agg_kind not in ('scalar', 'window', 'delta', 'fleet'))
  union select table_name, field_name, 'duplicate_field' from d
  group by table_name, field_name having count(*) > 1
)
select * from p
union all
select null, null, 'empty_catalog' where not exists (select 1 from etl_fields)
"""

_LOG_SAMPLES = r"""
lines as (
  select *, coalesce(starts_with(string_split(line, ',')[2], '"\\'), false) as is_header
  from perf_log_lines
),
samples as (
  select l.log_path, l.line_no,
         nullif(regexp_extract(l.log_path, 'host_name=([^/]*)', 1), '') as host_name,
         (select h.line from lines h
          where h.log_path = l.log_path and h.is_header and h.line_no < l.line_no
          order by h.line_no desc limit 1) as header,
         l.line as "values"
  from lines l where not l.is_header
)"""

READ_COUNTER_LOGS_SQL = "with " + _LOG_SAMPLES + """
select * from samples where header is not null
"""

LATEST_COUNTER_SAMPLES_SQL = "with " + _LOG_SAMPLES + """,
timed as (
  select *, try_strptime(left(replace(string_split("values", ',')[1], '"', ''), 19),
                         '%m/%d/%Y %H:%M:%S') as ts
  from samples where header is not null
)
select log_path, line_no, host_name, header, "values" from (
  select *, row_number() over (partition by log_path order by ts desc, line_no desc) as rn
  from timed where ts is not null
) where rn = 1
"""

#: Log lines as samples that arrive in the order of their timestamp text.
_LOGS_AS_SAMPLES = _LOG_SAMPLES + """,
counter_samples as (
  select row_number() over (order by split_part(replace("values", '"', ''), ',', 1), "values", line_no, log_path) as arrival_seq,
         log_path, line_no, host_name, header, "values"
  from samples where header is not null
)"""
_ALL_LOGS = "with " + ",".join([_LOGS_AS_SAMPLES, _PARSED, _COUNTERS, _MATCHED, _STATUS]) + "\n"

COUNTER_LOG_ETL_SQL = _ALL_LOGS + "select log_path, line_no, status from status join counter_samples using (arrival_seq)"

LOG_FACT_SAMPLES_SQL = _ALL_LOGS + "select table_name, date_time_key, server_name, host_name, rejected + 1 as samples from win"

#: Every key that a log's newest line fed is taken before the second load begins.
COUNTER_LOG_BACKFILL_SQL = _ALL_LOGS + """, newest as (
  select arrival_seq from (
    select arrival_seq, row_number() over (partition by log_path order by ts desc, line_no desc) as rn
    from (select *, try_strptime(left(replace(string_split("values", ',')[1], '"', ''), 19), '%m/%d/%Y %H:%M:%S') as ts from counter_samples)
    where ts is not null
  ) where rn = 1
), taken as (
  select distinct c.arrival_seq from cand c
  join (select table_name, date_time_key, server_name, host_name from cand semi join newest using (arrival_seq)) k
    using (table_name, date_time_key, server_name, host_name)
)
select s.log_path, s.line_no, case when t.arrival_seq is not null then 'duplicate key' else status end as status
from status join counter_samples s using (arrival_seq) left join taken t using (arrival_seq)
"""

COUNTER_OUTAGES_SQL = _ALL + """, minutes as (select distinct server_name, date_time_key as m from cand),
gaps as (
  select server_name, m as last_minute, lead(m) over (partition by server_name order by m) as next_minute,
         date_diff('minute', m, coalesce(next_minute, (select max(m) from minutes))) as outage_minutes
  from minutes
)
select g.*, (select count(*) from ident i where i.server_name = g.server_name and i.date_time_key > g.last_minute
             and (g.next_minute is null or i.date_time_key < g.next_minute)) as unstored_samples
from gaps g where outage_minutes > 610
"""

STREAM_MULTI_BATCH_SQL = _ALL + """, steps as (
  select arrival_seq, status, ntile(4) over (order by arrival_seq) as step from status
)
select step, arrival_seq, status from steps union all select 5, arrival_seq, status from steps where step = 4
"""
