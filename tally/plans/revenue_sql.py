"""Reference SQL (DuckDB dialect) stating what each revenue job returns.

Each constant runs over views named after the raw tables and is used by the
test suite to check the Spark jobs.  Movements are stated from the calendar (does
the user pay in the month before, or in the month after?) and neighbouring paying
months from a self-join, where the Spark jobs use windows, so that a mistake in
those shows up as a difference.
"""

MONTHLY_REVENUE_SQL = """
select user_id,
       cast(date_trunc('month', payment_date) as date) as period_month,
       sum(revenue_amount_usd) as month_revenue,
       count(*) as payment_count
from game_payments
group by all
"""

#: A user's paying months, and the user's range of them with the regularity coefficient.
_MONTHS = """
months as (
  select user_id, cast(date_trunc('month', payment_date) as date) as period_month,
         sum(revenue_amount_usd) as month_revenue
  from game_payments
  group by all
), tenure as (
  select user_id, count(period_month) as paying_months,
         min(period_month) as first_month, max(period_month) as last_month,
         cast(date_diff('month', min(period_month), max(period_month)) % 12 as integer) as gap_months,
         cast(count(period_month) as double) / (gap_months + 1) as coeff_mrr
  from months
  group by user_id
)
"""

USER_TENURE_SQL = "with " + _MONTHS + "select user_id, paying_months, first_month, last_month from tenure"

PAYMENT_REGULARITY_SQL = "with " + _MONTHS + "select user_id, paying_months, gap_months, coeff_mrr from tenure"

USER_MONTH_SERIES_SQL = "with " + _MONTHS + """
, beside as (
  select m.user_id, m.period_month, any_value(m.month_revenue) as month_revenue,
         max(o.period_month) filter (o.period_month < m.period_month or m.period_month is null) as prev_pay_month,
         min(o.period_month) filter (o.period_month > m.period_month) as next_pay_month
  from months m
  join months o on o.user_id is not distinct from m.user_id
  group by all
)
select b.period_month, b.user_id, b.month_revenue,
       p.month_revenue as prev_pay_revenue, b.prev_pay_month, b.next_pay_month,
       cast(b.period_month + to_months(1) as date) as next_calendar,
       cast(b.period_month - to_months(1) as date) as prev_calendar,
       t.coeff_mrr
from beside b
join tenure t on t.user_id is not distinct from b.user_id
left join months p on p.user_id is not distinct from b.user_id and p.period_month = b.prev_pay_month
"""

#: Whether a user pays in the calendar months around a paying month decides which movements it causes.
MOVEMENT_LEDGER_SQL = "with " + _MONTHS + """
, calendar as (
  select m.*, t.coeff_mrr,
         coalesce(m.period_month = t.first_month, t.first_month is null) as is_first,
         last_month.user_month is not null as pays_before,
         last_month.month_revenue as revenue_before,
         exists (
           from months o
           where o.user_id is not distinct from m.user_id and o.period_month = m.period_month + to_months(1)
         ) as pays_after
  from months m
  join tenure t on t.user_id is not distinct from m.user_id
  left join (select *, period_month as user_month from months) last_month
    on last_month.user_id is not distinct from m.user_id
   and last_month.user_month = m.period_month - to_months(1)
), kinds(type_r, months_later, sign) as (
  values ('back_churned_revenue', 1, 1), ('churned_revenue', 1, -1), ('contraction', 0, -1),
         ('expantion', 0, 1), ('new_mrr', 1, 1), ('revenue', 0, 1)
)
select cast(c.period_month + to_months(k.months_later) as date) as period_month,
       c.user_id, k.sign * c.month_revenue as month_revenue, k.type_r, c.coeff_mrr
from calendar c
join kinds k on case k.type_r
  when 'revenue' then true
  when 'new_mrr' then c.is_first
  when 'churned_revenue' then not c.pays_after
  when 'expantion' then c.month_revenue > c.revenue_before
  when 'contraction' then c.month_revenue < c.revenue_before
  else c.period_month is not null and not c.is_first and not c.pays_before
end
"""


def _movement_sql(type_r: str) -> str:
    return f"select * from ({MOVEMENT_LEDGER_SQL}) where type_r = '{type_r}'"


MRR_REVENUE_SQL = _movement_sql("revenue")
MRR_NEW_SQL = _movement_sql("new_mrr")
MRR_CHURNED_SQL = _movement_sql("churned_revenue")
MRR_EXPANSION_SQL = _movement_sql("expantion")
MRR_CONTRACTION_SQL = _movement_sql("contraction")
MRR_REACTIVATED_SQL = _movement_sql("back_churned_revenue")

MRR_REPORT_SQL = (
    "with l as (" + MOVEMENT_LEDGER_SQL + ")\n"
    "select l.*, u.game_name, u.language, u.has_older_device_model\n"
    "from l join game_paid_users u on u.user_id = l.user_id"
)

MRR_MONTHLY_SUMMARY_SQL = (
    "with l as (" + MOVEMENT_LEDGER_SQL + ")\n"
    "select period_month, type_r, cast(sum(month_revenue) as decimal(38,2)) as amount,\n"
    "       count(distinct user_id) as users, count(*) as movement_rows\n"
    "from l group by period_month, type_r"
)

MRR_BY_SEGMENT_SQL = (
    "with r as (" + MRR_REPORT_SQL + ")\n"
    "select period_month, type_r, game_name, language, has_older_device_model,\n"
    "       cast(sum(month_revenue) as decimal(38,2)) as amount,\n"
    "       count(distinct user_id) as users, count(*) as movement_rows\n"
    "from r group by all"
)

COHORT_RETENTION_SQL = """
with pm as (
  select distinct user_id, cast(date_trunc('month', payment_date) as date) as m
  from game_payments where user_id is not null and payment_date is not null
), c as (
  select user_id, m, min(m) over (partition by user_id) as cohort_month from pm
), a as (
  select cohort_month, cast(date_diff('month', cohort_month, m) as integer) as months_since,
         count(*) as active_users
  from c group by all
), s as (
  select cohort_month, count(distinct user_id) as cohort_users from c group by all
)
select a.cohort_month, a.months_since, a.active_users, s.cohort_users,
       cast(a.active_users as double) / s.cohort_users as retention
from a join s using (cohort_month)
"""

LEDGER_USERS_MISSING_SQL = """
select p.user_id, count(*) as payment_rows, sum(p.revenue_amount_usd) as total_revenue
from game_payments p
where not exists (select 1 from game_paid_users u where u.user_id = p.user_id)
group by p.user_id
"""

PAID_USER_DUPLICATES_SQL = """
select user_id, count(*) as copies,
       count(distinct (coalesce(game_name, chr(0)) || chr(1) || coalesce(language, chr(0))
                       || chr(1) || coalesce(cast(has_older_device_model as varchar), chr(0)))
       ) as variants
from game_paid_users
group by user_id
having count(*) >= 2
"""

#: A user-month belongs to a month's bridge by its revenue there and in the month before.
MRR_BRIDGE_SQL = """
with paid as (
  select user_id, cast(date_trunc('month', payment_date) as date) as m, coalesce(sum(revenue_amount_usd), 0) as r
  from game_payments where payment_date is not null group by all
), months as (
  select m from paid union select cast(m + to_months(1) as date) from paid
), sides as (
  select months.m, now.r as now, before.r as before,
         exists (select 1 from paid p where p.user_id is not distinct from u.user_id and p.m < months.m) as known
  from months cross join (select distinct user_id from paid) u
  left join paid now on now.m = months.m and now.user_id is not distinct from u.user_id
  left join paid before on before.m = months.m - to_months(1) and before.user_id is not distinct from u.user_id
  where now.r is not null or before.r is not null
)
select m as period_month, coalesce(sum(before), 0) as opening,
       coalesce(sum(now) filter (not known), 0) as new_revenue,
       coalesce(sum(now) filter (known and before is null), 0) as reactivated,
       coalesce(sum(now - before) filter (now > before), 0) as expansion,
       coalesce(sum(now - before) filter (now < before), 0) as contraction,
       coalesce(-sum(before) filter (now is null), 0) as churned,
       coalesce(sum(now), 0) as closing
from sides group by m
"""

LEDGER_REFRESH_SIZES_SQL = """
with numbered as (
  select user_id, 1 + coalesce(cast(payment_date >= date '2023-12-29' as int) + cast(payment_date >= date '2023-12-30' as int)
                               + cast(payment_date >= date '2023-12-31' as int), 0) as refresh
  from game_payments
)
select r.refresh, count(n.refresh) as payments, count(distinct {'u': n.user_id}) filter (n.refresh is not null) as touched_users
from (values (1), (2), (3), (4)) r(refresh) left join numbered n using (refresh)
group by r.refresh
"""
