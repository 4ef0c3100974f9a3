select emp_id, workplace_code, tap_ts_utc as entry_ts_utc, min(floor) as floor,
       count(*) as entry_taps
from localize_taps entry
where emp_id is not null
  and direction = 'in'
  and tap_ts_utc + interval 16 hour
      < (select max(tap_ts_utc) from localize_taps where emp_id is not null)
  and not exists (
      select 1
      from localize_taps leaving
      where leaving.emp_id = entry.emp_id
        and leaving.workplace_code = entry.workplace_code
        and leaving.direction is distinct from 'in'
        and leaving.tap_ts_utc between entry.tap_ts_utc and entry.tap_ts_utc + interval 16 hour
  )
group by all
