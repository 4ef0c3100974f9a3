select dept_l4, count(*) as office_days, count(*) filter (is_no_show) as no_show_days,
       no_show_days / office_days as team_no_show_rate
from rolling_no_shows
join hr_roster using (emp_id)
group by dept_l4
