select booking_id, emp_id, workplace_code, floor, booking_date,
       arg_min(kind, standing) as absence_kind, arg_min(id, standing) as absence_id
from desk_bookings
join absence_spans using (emp_id)
where status = 'confirmed' and booking_date between start_date and end_date
group by all
