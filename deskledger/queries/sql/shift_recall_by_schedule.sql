select coalesce(office_days, 0)::int as office_days_per_week, count(distinct emp_id) as employees,
       count(*) filter (truth_label = 'P8') as planted,
       count(*) filter (label = 'P8') as predicted,
       count(*) filter (truth_label = 'P8' and label = 'P8') as correct,
       correct / nullif(planted, 0) as recall, correct / nullif(predicted, 0) as "precision"
from audited_days
left join (
    select emp_id, count(*) as office_days from roster_office_weekdays group by emp_id
) using (emp_id)
group by office_days_per_week
