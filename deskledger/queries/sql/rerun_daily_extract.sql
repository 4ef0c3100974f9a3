select emp_id, local_date, dept_l1, dept_l2, dept_l3, dept_l4, workplace_code, city, region, floor,
       label, label_class, label_reason, consumed_desk, hours_present
from label_employee_days
join hr_roster using (emp_id, dept_l4)
where local_date = (select max(date_day) from reporting_calendar)
