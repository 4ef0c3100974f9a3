select workplace_code, floor, delivered_workstations, count(taps) as periods,
       coalesce(sum(epoch_us(end_ts_utc) - epoch_us(start_ts_utc)), 0) / 36e8 as hours_in_use,
       coalesce(sum(idle_minutes), 0) * 6e7
           / nullif(epoch_us(max(end_ts_utc)) - epoch_us(min(start_ts_utc)), 0) as idle_share,
       max(idle_minutes) / 60 as longest_idle_hours, coalesce(max(badges), 0) as most_badges
from estate_floor
left join floor_use_periods using (workplace_code, floor)
group by all
