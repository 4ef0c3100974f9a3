select b.booking_id, b.emp_id, b.booking_date, min(t.tap_ts_local) as first_entry_ts,
       first_entry_ts is null as is_unused
from desk_bookings b
left join localize_taps t
    on t.emp_id = b.emp_id and t.local_date = b.booking_date and t.direction = 'in'
where b.status = 'confirmed'
group by 1, 2, 3
