select *, date_diff('minute', left_ts, back_ts) as break_minutes
from (
    select emp_id, business_date as local_date, lag(tap_ts_local) over visit as left_ts,
           lag(exit_workplace) over visit as left_workplace, tap_ts_local as back_ts, back_workplace
    from (
        select emp_id, business_date, tap_ts_local,
               if(bool_and(direction is not distinct from 'out'), min(workplace_code), null)
                   as exit_workplace,
               min(workplace_code) filter (direction = 'in') as back_workplace
        from tap_business_dates
        group by all
    )
    window visit as (partition by emp_id, business_date order by tap_ts_local)
)
where left_workplace is not null and back_workplace is not null
