"""Reference SQL (DuckDB dialect) stating what each clickstream job returns.

Parameter lookups are spelled with list lambdas over ``event_params``; the
segment and landing CTEs follow the report's definitions directly.
Correlations that DuckDB reports as NaN (constant input) compare as NULL.
"""


def _p(key: str) -> str:
    """Value struct of the first entry keyed ``key``."""
    return f"(list_filter(event_params, lambda p: p.key = '{key}'))[1].value"


def _num(key: str) -> str:
    v = _p(key)
    return f"coalesce(cast({v}.int_value as double), {v}.float_value, {v}.double_value)"


_DATE = "cast(make_timestamp(event_timestamp) as date)"
_RANGE = "table_suffix between '20210101' and '2021231'"
_PAGE = (
    "nullif(regexp_extract(" + _p("page_location") + ".string_value, "
    "'^https?://[^/]+/([^?]+)(?:\\?|$)', 1), '')"
)

_EVENTS = f"ev as (select * from web_events where {_RANGE})"

_SEGMENTS = f"""
seg as (
  select {_DATE} as event_date,
         traffic_source.source as source,
         traffic_source.medium as medium,
         {_p('campaign')}.string_value as event_campaign,
         {_num('ga_session_id')} as session_id,
         user_pseudo_id,
         max(case when event_name = 'add_to_cart' then 1 else 0 end) as add_to_cart,
         max(case when event_name = 'begin_checkout' then 1 else 0 end) as begin_checkout,
         max(case when event_name = 'purchase' then 1 else 0 end) as purchase,
         coalesce(max({_num('session_engaged')}), 0) as session_engaged,
         coalesce(sum({_p('engagement_time_msec')}.int_value), 0) as engagement_time_msec
  from ev
  group by all
)"""

_LANDING = f"""
lp as (
  select user_pseudo_id, {_num('ga_session_id')} as session_id, {_PAGE} as page
  from ev where event_name = 'session_start'
)"""

_JOINED = """
j as (
  select seg.*, lp.page from seg
  join lp on lp.user_pseudo_id = seg.user_pseudo_id and lp.session_id = seg.session_id
)"""

_WITH_JOIN = "with " + ",".join([_EVENTS, _SEGMENTS, _LANDING, _JOINED]) + "\n"
_WITH_SEG = "with " + ",".join([_EVENTS, _SEGMENTS]) + "\n"

SCAN_DATE_SHARDS_SQL = f"select * from web_events where {_RANGE}"

SESSION_SEGMENTS_SQL = _WITH_SEG + "select * from seg"

LANDING_PAGES_SQL = "with " + ",".join([_EVENTS, _LANDING]) + "\nselect * from lp"

LANDING_PAGE_REPORT_SQL = _WITH_JOIN + """
select page,
       count(distinct (session_id, user_pseudo_id)) as count_of_session,
       sum(purchase) as purchase_count,
       corr(session_engaged, engagement_time_msec) as corr_engage,
       corr(purchase, engagement_time_msec) as corr_purchase
from j group by page
"""

LANDING_PAGE_CONVERSION_SQL = _WITH_JOIN + """
select event_date, source, medium, event_campaign, page,
       count(distinct (session_id, user_pseudo_id)) as count_of_session,
       sum(purchase) as purchase_count,
       round(sum(purchase) / count(distinct (session_id, user_pseudo_id)) * 100, 2)
         as purchase_convers,
       corr(session_engaged, engagement_time_msec) as corr_engage,
       corr(purchase, engagement_time_msec) as corr_purchase
from j group by all
"""

FUNNEL_SUMMARY_SQL = _WITH_SEG + """
select source, medium, count(*) as segments,
       sum(add_to_cart) as with_add_to_cart,
       sum(begin_checkout) as with_begin_checkout,
       sum(purchase) as with_purchase
from seg group by all
"""

CAMPAIGN_PERFORMANCE_SQL = _WITH_SEG + """
select event_campaign, count(*) as segments,
       count(distinct case when session_id is not null
                           then {'s': session_id, 'u': user_pseudo_id} end) as sessions,
       sum(purchase) as purchases,
       sum(purchase) / count(*) as purchase_rate
from seg group by all
"""

ENGAGEMENT_CORRELATION_BY_SOURCE_SQL = _WITH_SEG + """
select source, medium, count(*) as segments,
       corr(session_engaged, engagement_time_msec) as corr_engage,
       corr(purchase, engagement_time_msec) as corr_purchase
from seg group by all
"""

DAILY_TRAFFIC_SQL = f"""
with {_EVENTS}, f as (
  select {_DATE} as event_date, traffic_source.source as source,
         traffic_source.medium as medium, user_pseudo_id, event_name,
         {_num('ga_session_id')} as session_id
  from ev
)
select event_date, source, medium, count(*) as events,
       count(distinct user_pseudo_id) as users,
       count(distinct case when session_id is not null
                           then {{'u': user_pseudo_id, 's': session_id}} end) as sessions,
       count(*) filter (where event_name = 'purchase') as purchases
from f group by all
"""

SESSION_ROLLUP_SQL = f"""
with {_EVENTS}, f as (
  select event_timestamp, {_DATE} as event_date, traffic_source.source as source,
         traffic_source.medium as medium, {_p('campaign')}.string_value as event_campaign,
         {_num('ga_session_id')} as session_id, user_pseudo_id, event_name,
         {_p('engagement_time_msec')}.int_value as msec
  from ev
)
select user_pseudo_id, session_id,
       min(event_timestamp) as first_event_ts, max(event_timestamp) as last_event_ts,
       count(*) as events,
       count(distinct {{'d': event_date, 's': source, 'm': medium, 'c': event_campaign}})
         as segments,
       count(*) filter (where event_name = 'session_start') as session_starts,
       max(case when event_name = 'purchase' then 1 else 0 end) as purchase,
       coalesce(sum(msec), 0) as engagement_time_msec
from f where session_id is not null
group by all
"""

EVENT_PARAMS_FLAT_SQL = f"""
select event_timestamp, event_name, user_pseudo_id, table_suffix, {_DATE} as event_date,
       traffic_source.source as source, traffic_source.medium as medium,
       {_num('ga_session_id')} as session_id,
       {_p('campaign')}.string_value as campaign,
       {_p('page_location')}.string_value as page_location,
       {_num('session_engaged')} as session_engaged,
       {_p('engagement_time_msec')}.int_value as engagement_time_msec
from web_events
"""

PARAM_KEY_CONFLICTS_SQL = """
with e as (select row_number() over () as rid, table_suffix, event_name, event_params
           from web_events),
k as (select rid, table_suffix, event_name, unnest(event_params).key as key from e),
c as (select rid, table_suffix, event_name, key, count(*) as copies
      from k where key is not null group by all having count(*) >= 2)
select table_suffix, event_name, key, count(*) as conflicting_events,
       cast(max(copies) as integer) as max_copies
from c group by all
"""

PAGE_PATH_SQL = """
with u as (
  select unnest(list_filter(event_params, lambda p: p.key = 'page_location')).value.string_value
         as page_location
  from web_events
)
select page_location,
       nullif(regexp_extract(page_location, '^https?://[^/]+/([^?]+)(?:\\?|$)', 1), '') as page,
       count(*) as events
from u where page_location is not null group by page_location
"""

WEB_EVENTS_QUALITY_SQL = f"""
with d as (
  select table_suffix, count(*) as n,
         any_value(event_timestamp) as event_timestamp,
         any_value(event_params) as event_params
  from web_events
  group by event_timestamp, event_name, user_pseudo_id, traffic_source, event_params, table_suffix
)
select table_suffix, sum(n) as events, sum(n - 1) as duplicate_rows,
       coalesce(sum(n) filter (where {_num('ga_session_id')} is null), 0) as no_session_id,
       coalesce(sum(n) filter (where strftime({_DATE}, '%Y%m%d') <> table_suffix), 0) as off_day,
       coalesce(sum(n) filter (where len(list_distinct(list_filter([p.key for p in event_params],
                                                          lambda k: k is not null)))
                        < len(list_filter([p.key for p in event_params], lambda k: k is not null))), 0)
         as repeated_keys,
       coalesce(sum(n) filter (where {_p('session_engaged')}.string_value is not null
                        and {_p('session_engaged')}.int_value is null
                        and {_p('session_engaged')}.float_value is null
                        and {_p('session_engaged')}.double_value is null), 0) as string_engaged
from d group by table_suffix
"""

PURCHASE_ATTRIBUTION_SQL = f"""
with {_EVENTS}, purchases as (
  select distinct user_pseudo_id, event_timestamp, {_p('transaction_id')}.string_value as transaction_id,
         {_p('currency')}.string_value as currency, {_num('value')} as value
  from ev where event_name = 'purchase'
), touches as (
  select user_pseudo_id, event_timestamp as touch_timestamp, min({_p('campaign')}.string_value) as campaign
  from ev where {_p('campaign')}.string_value is not null group by all
)
select p.*, t.campaign, t.touch_timestamp
from purchases p asof left join touches t
  on t.user_pseudo_id = p.user_pseudo_id and t.touch_timestamp <= p.event_timestamp
"""

REBUILD_EVENT_SHARDS_SQL = f"""
with dated as (select *, strftime({_DATE}, '%Y%m%d') as day from web_events)
select day as table_suffix, count(*) as source_rows, count(*) filter (table_suffix is distinct from day) as moved_rows,
       count(distinct {{'t': event_timestamp, 'n': event_name, 'u': user_pseudo_id, 's': traffic_source, 'p': event_params}}) as events
from dated group by day
"""
