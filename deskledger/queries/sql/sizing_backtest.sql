with split as (select ceil(count(*) / 2) as last_history_week from calendar_weeks),
test_days as (
    select dept_l4, workplace_code, floor, desks_consumed
    from unit_daily_demand
    join calendar_weeks using (iso_year_week)
    where is_demand_eligible_day and week_number > (from split)
)
select dept_l4, workplace_code, floor, allocated_workstations, required_workstations,
       count(desks_consumed) as test_days,
       count(*) filter (desks_consumed > required_workstations) as overflow_days,
       sum(greatest(desks_consumed - required_workstations, 0))::bigint as desk_days_short,
       max(greatest(desks_consumed - required_workstations, 0)) as worst_shortfall
from units_sized_by_history
left join test_days using (dept_l4, workplace_code, floor)
where estimator = 'parametric' and history_weeks = (from split)
group by all
