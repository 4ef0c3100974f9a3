select t.emp_id, t.workplace_code, t.floor, t.direction, t.tap_ts_utc,
       (t.tap_ts_utc at time zone 'UTC') at time zone f.timezone as tap_ts_local,
       tap_ts_local::date as local_date,
       f.city, f.region, f.country
from badge_taps t
join estate_floor f using (workplace_code, floor)
