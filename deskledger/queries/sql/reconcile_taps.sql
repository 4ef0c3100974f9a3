select t.workplace_code,
       case
           when f.floor is null then 'unknown_floor'
           when t.emp_id is null then 'no_badge'
           when r.emp_id is null then 'unknown_badge'
           when l.label_first_pass in ('P6', 'P7') then 'not_employed'
           when l.label_first_pass in ('P1', 'P2', 'P3', 'P4') then 'planned_absence'
           when a.dept_l4 is null then 'no_allocation'
           else 'counted'
       end as outcome,
       count(*) as taps, count(*) filter (t.local_date > t.tap_ts_utc::date + 1) as late_taps
from badge_taps t
left join estate_floor f using (workplace_code, floor)
left join (
    select distinct emp_id, workplace_code, floor, tap_ts_utc, business_date from tap_business_dates
) b using (emp_id, workplace_code, floor, tap_ts_utc)
left join hr_roster r on r.emp_id = t.emp_id
left join first_pass_labels l on l.emp_id = t.emp_id and l.local_date = b.business_date
left join desk_allocation a
    on (a.dept_l4, a.workplace_code, a.floor) = (r.dept_l4, r.workplace_code, r.floor)
group by 1, 2
