with booked as (
    select distinct emp_id, workplace_code, booking_date as local_date
    from desk_bookings
    where status = 'confirmed'
),
people as (
    select workplace_code, local_date,
           case
               when tap_workplace is null then 'stayed_away'
               when tap_workplace = workplace_code then 'came'
               else 'went_elsewhere'
           end as outcome
    from booked
    left join daily_presence using (emp_id, local_date)
    union all
    select workplace_code, local_date, 'walked_in'
    from (select emp_id, local_date, tap_workplace as workplace_code from daily_presence)
    anti join booked using (emp_id, workplace_code, local_date)
    where emp_id in (select emp_id from hr_roster where is_free_sharing)
)
select w.workplace_code, date_day as local_date, free_sharing_workstations,
       count(*) filter (outcome <> 'walked_in') as bookers,
       count(*) filter (outcome = 'came') as came,
       count(*) filter (outcome = 'went_elsewhere') as went_elsewhere,
       count(*) filter (outcome = 'stayed_away') as stayed_away,
       count(*) filter (outcome = 'walked_in') as walk_ins,
       greatest(came + walk_ins - free_sharing_workstations, 0) as desks_short,
       bookers > free_sharing_workstations as is_overbooked
from workplace_dimension w
join reporting_calendar on true
left join people p on p.workplace_code = w.workplace_code and p.local_date = date_day
group by w.workplace_code, date_day, free_sharing_workstations
