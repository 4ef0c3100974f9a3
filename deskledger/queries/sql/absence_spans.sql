select *, row_number() over (order by precedence, applied_ts nulls last, id) as standing
from (
    select emp_id, 'leave' as kind, 1 as precedence, applied_ts, leave_id as id,
           start_date, end_date
    from leave_requests
    where status = 'approved'
    union
    select emp_id, 'travel', 2, null, booking_id, depart_date, return_date
    from travel_bookings
    where booking_status = 'confirmed'
    union
    select emp_id, 'assignment', 3, null, assignment_id, start_date, end_date
    from assignments
)
where start_date <= end_date
