select emp_id, local_date, hours_present,
       arg_min(kind, standing) as absence_kind, arg_min(id, standing) as absence_id
from daily_presence
join absence_spans using (emp_id)
where local_date between start_date and end_date
group by all
