select workplace_code, floor, date_trunc('hour', tap_ts_local) as hour_start, count(*) as taps,
       count(*) filter (direction = 'in') as entries, count(*) filter (direction = 'out') as exits
from localize_taps
group by all
