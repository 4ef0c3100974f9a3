select workplace_code, floor, min(tap_ts_utc) as start_ts_utc, max(tap_ts_utc) as end_ts_utc,
       arg_min(tap_ts_local, tap_ts_utc) as start_ts_local, count(*) as taps,
       count(distinct emp_id) as badges, max(pause) filter (pause > 60) as idle_minutes
from (
    select *,
           count(*) filter (pause > 60)
               over (partition by workplace_code, floor order by tap_ts_utc) as period_number
    from (
        select *,
               (epoch_us(tap_ts_utc) - lag(epoch_us(tap_ts_utc))
                   over (partition by workplace_code, floor order by tap_ts_utc)) / 6e7 as pause
        from localize_taps
    )
)
group by workplace_code, floor, period_number
