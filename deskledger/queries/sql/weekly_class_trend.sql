select strftime(local_date, '%G-W%V') as iso_year_week,
       sum(attended + planned + optimizable)::bigint as employee_days,
       sum(attended) / employee_days as attended_share,
       sum(planned) / employee_days as planned_share,
       sum(optimizable) / employee_days as optimizable_share,
       optimizable_share - lag(optimizable_share) over (order by iso_year_week)
           as optimizable_change
from daily_class_mix
group by iso_year_week
