with ends as (
    select dept_l4, workplace_code, floor,
           arg_min(headcount, local_date) as first_headcount,
           arg_max(headcount, local_date) as last_headcount,
           (first_headcount - last_headcount) / first_headcount as decline,
           max(allocated_workstations) as allocated_workstations
    from unit_daily_demand
    group by dept_l4, workplace_code, floor
)
select ends.*, recoverable_workstations, monthly_saving
from ends
left join size_units using (dept_l4, workplace_code, floor)
where first_headcount > 0 and 10 * (first_headcount - last_headcount) >= first_headcount
