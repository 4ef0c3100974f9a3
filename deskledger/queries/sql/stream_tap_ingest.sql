select utc_date, outcome, count(*) as taps
from (
    select tap_ts_utc::date as utc_date,
           case
               when (emp_id is not null and floor > 0 and direction in ('in', 'out')) is not true
                   then 'invalid'
               when timezone is null then 'unknown_floor'
               when row_number() over (
                   partition by emp_id, workplace_code, floor, tap_ts_utc, direction
               ) = 1 then 'accepted'
               else 'repeat'
           end as outcome
    from badge_taps
    left join estate_floor using (workplace_code, floor)
)
group by all
