with filed_taps as (
    select emp_id, workplace_code, t.local_date as filed_on,
           ((tap_ts_utc at time zone 'UTC') at time zone timezone)::date as site_date,
           t.local_date::timestamp > tap_ts_utc + interval 50 hours as is_overdue
    from badge_taps t
    join estate_floor using (workplace_code, floor)
),
judged as (
    select *,
           count(*) over (partition by workplace_code, site_date) as in_all,
           count(*) over (partition by workplace_code, site_date order by filed_on) as so_far,
           bool_and(is_overdue) over (partition by emp_id, site_date)
               and emp_id in (select emp_id from hr_roster) as is_hidden
    from filed_taps
)
select workplace_code, site_date as local_date, count(*) as taps,
       count(*) filter (is_overdue) as overdue_taps,
       min(filed_on) filter (200 * (in_all - so_far) <= in_all) as complete_on,
       count(distinct emp_id) filter (is_hidden) as hidden_employees
from judged
group by workplace_code, site_date
having 2 * overdue_taps > taps
