select local_date as dt, workplace_code, count(*) as taps, count(distinct emp_id) as badges,
       min(tap_ts_utc) as first_tap_utc, max(tap_ts_utc) as last_tap_utc
from badge_taps
where local_date > (select max(local_date) - 7 from badge_taps)
group by all
