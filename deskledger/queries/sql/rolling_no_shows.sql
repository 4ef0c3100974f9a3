select emp_id, local_date,
       (row_number() over (partition by emp_id order by local_date))::int as office_day_seq,
       label_first_pass in ('O1', 'O4') as is_no_show,
       count(*) filter (is_no_show) over recent as no_shows_in_window,
       count(*) over recent as office_days_in_window,
       no_shows_in_window / office_days_in_window as no_show_rate_in_window
from first_pass_labels
join employee_day_evidence using (emp_id, local_date)
anti join shifted_days using (emp_id, local_date)
where is_team_office_day and label_first_pass in ('ATTENDED', 'O1', 'O3', 'O4')
window recent as (partition by emp_id order by local_date rows 9 preceding)
