select here.emp_id, here.workplace_code, here.tap_ts_utc,
       there.workplace_code as other_workplace, there.tap_ts_utc as other_ts_utc
from localize_taps here
join localize_taps there
  on there.emp_id = here.emp_id
 and there.workplace_code <> here.workplace_code
 and there.tap_ts_utc between here.tap_ts_utc - interval 30 minute and here.tap_ts_utc
qualify row_number() over (
    partition by here.emp_id, here.workplace_code, here.tap_ts_utc
    order by there.tap_ts_utc desc, there.workplace_code
) = 1
