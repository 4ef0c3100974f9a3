with arrivals as (
    select a.tap_workplace as workplace_code, a.tap_floor as floor, local_date, a.emp_id,
           a.first_tap_ts as instant,
           count(*) filter (a.first_tap_ts between b.first_tap_ts and b.last_tap_ts) as present
    from daily_presence a
    join daily_presence b using (tap_workplace, tap_floor, local_date)
    group by all
)
select workplace_code, floor, local_date, count(*) as visits, max(present) as peak_present,
       first(instant order by present desc, instant) as peak_ts, delivered_workstations,
       peak_present > delivered_workstations as is_over_capacity
from arrivals
join estate_floor using (workplace_code, floor)
group by workplace_code, floor, local_date, delivered_workstations
