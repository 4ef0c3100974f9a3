select dept_l4, workplace_code, floor, min(local_date) as free_from, max(local_date) as free_until,
       count(*) as free_days, holders_away,
       least(holders_away, greatest(allocated_workstations, 0)) as lendable_workstations
from (
    select *,
           local_date - (row_number() over (
               partition by dept_l4, workplace_code, floor, holders_away order by local_date
           ))::int as run
    from holders_away_by_date
)
left join desk_allocation using (dept_l4, workplace_code, floor)
group by dept_l4, workplace_code, floor, holders_away, allocated_workstations, run
