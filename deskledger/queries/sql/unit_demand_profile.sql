select dept_l4, workplace_code, floor, dept_l1, dept_l2, dept_l3, city, region,
       allocated_workstations, cost_per_workstation_month,
       max(headcount) as headcount, count(*) as eligible_days,
       count(distinct iso_year_week) as weeks_observed,
       avg(desks_consumed) as mean_demand, max(desks_consumed) as peak_demand,
       sum(columns('^o[1-4]_'))::bigint
from unit_daily_demand
where is_demand_eligible_day
group by all
