with key_sizes(dataset, size) as (
    select 'estate_floor', count(*) from estate_floor group by workplace_code, floor
    union all
    select 'hr_roster', count(*) from hr_roster group by emp_id
    union all
    select 'leave_requests', count(*) from leave_requests group by leave_id
    union all
    select 'travel_bookings', count(*) from travel_bookings group by booking_id
    union all
    select 'desk_bookings', count(*) from desk_bookings group by booking_id
    union all
    select 'assignments', count(*) from assignments group by assignment_id
    union all
    select 'public_holidays', count(*) from public_holidays group by country, holiday_date
    union all
    select 'desk_allocation', count(*) from desk_allocation group by dept_l4, workplace_code, floor
    union all
    select 'team_seating', count(*) from team_seating group by dept_l4, workplace_code, floor
    union all
    select 'leave_days', count(*) from leave_days group by emp_id, leave_date
    union all
    select 'label_employee_days', count(*) from label_employee_days group by emp_id, local_date
)
select dataset, sum(size)::bigint as row_count, count(*) as distinct_keys,
       count(*) filter (size > 1) as repeated_keys, repeated_keys = 0 as passed
from key_sizes
group by dataset
