select dept_l4, workplace_code, floor, members, allocated_workstations,
       allocated_workstations - recoverable_workstations as kept_workstations, expected_demand,
       list_sum([odds[n + 1] * (n > allocated_workstations)::int for n in demands]) as risk_now,
       list_sum([odds[n + 1] * (n > kept_workstations)::int for n in demands]) as risk_after,
       list_sum([odds[n + 1] * greatest(n - kept_workstations, 0) for n in demands])
           as expected_desks_short
from (
    select dept_l4, workplace_code, floor, count(*) as members, sum(chance) as expected_demand,
           range(count(*) + 1) as demands,
           list_reduce(
               list([1 - chance, chance]),
               lambda known, next: [
                   coalesce(known[n], 0) * next[1] + coalesce(known[n - 1], 0) * next[2]
                   for n in range(1, len(known) + 2)
               ]
           ) as odds
    from (
        select dept_l4, workplace_code, floor, emp_id, avg(consumed_desk::int) as chance
        from label_employee_days
        join hr_roster using (emp_id, dept_l4)
        join unit_daily_demand using (dept_l4, workplace_code, floor, local_date)
        join peak_weekday_demand using (dept_l4, workplace_code, floor)
        where is_demand_eligible_day and isodow(local_date) - 1 = peak_weekday
        group by all
    )
    group by dept_l4, workplace_code, floor
)
join size_units using (dept_l4, workplace_code, floor)
