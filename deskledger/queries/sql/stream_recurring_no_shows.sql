select emp_id, dept_l4, count(*) as o2_days,
       min(local_date) as first_o2_date, max(local_date) as last_o2_date
from label_employee_days
where label = 'O2'
group by all
