select * from label_employee_days join employee_day_truth using (emp_id, local_date)
