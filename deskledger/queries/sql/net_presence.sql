select * exclude (visit_minutes), (visit_minutes - break_minutes) / 60 as hours_inside,
       hours_inside < 2.5 and hours_present >= 2.5 as is_hidden_short_visit
from (
    select emp_id, local_date, hours_present, count(back_ts) as breaks,
           coalesce(sum(break_minutes), 0)::bigint as break_minutes,
           date_diff('minute', first_tap_ts, last_tap_ts) as visit_minutes
    from daily_presence
    left join visit_breaks using (emp_id, local_date)
    group by all
)
