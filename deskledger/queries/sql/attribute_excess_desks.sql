select dept_l4, workplace_code, floor, u.city, u.recoverable_workstations,
       least(coalesce(s.first_headcount - s.last_headcount, 0), u.recoverable_workstations)
           as stale_desks,
       least(
           greatest(u.allocated_workstations - stale_desks - d.headcount, 0),
           u.recoverable_workstations - stale_desks
       ) as oversupplied_desks,
       u.recoverable_workstations - stale_desks - oversupplied_desks as off_schedule_desks
from size_units u
join unit_daily_demand d using (dept_l4, workplace_code, floor)
left join stale_allocations s using (dept_l4, workplace_code, floor)
where u.recoverable_workstations > 0
  and d.local_date = (select max(date_day) from reporting_calendar)
