with counts(source, row_count, valid_rows) as (
    select 'badge_taps', (select count(*) from badge_taps), count(*)
    from badge_taps
    where columns(*) is not null
        and floor > 0 and direction in ('in', 'out')
    union all
    select 'estate_floor', (select count(*) from estate_floor), count(*)
    from estate_floor
    where columns(*) is not null
        and region in ('AMER', 'EMEA', 'APAC') and floor > 0
        and cost_per_workstation_month > 0 and not isnan(cost_per_workstation_month)
        and delivered_workstations >= 0 and free_sharing_workstations >= 0
    union all
    select 'hr_roster', (select count(*) from hr_roster), count(*)
    from hr_roster
    where columns(* exclude (term_date)) is not null
        and region in ('AMER', 'EMEA', 'APAC') and floor > 0
    union all
    select 'public_holidays', (select count(*) from public_holidays), count(*)
    from public_holidays
    where columns(*) is not null
    union all
    select 'leave_requests', (select count(*) from leave_requests), count(*)
    from leave_requests
    where columns(*) is not null
        and leave_type in ('annual', 'sick', 'parental', 'unpaid', 'comp')
        and status in ('approved', 'pending', 'cancelled')
    union all
    select 'travel_bookings', (select count(*) from travel_bookings), count(*)
    from travel_bookings
    where columns(*) is not null
        and booking_status in ('confirmed', 'cancelled')
    union all
    select 'assignments', (select count(*) from assignments), count(*)
    from assignments
    where columns(*) is not null
    union all
    select 'desk_bookings', (select count(*) from desk_bookings), count(*)
    from desk_bookings
    where columns(*) is not null
        and floor > 0
    union all
    select 'desk_allocation', (select count(*) from desk_allocation), count(*)
    from desk_allocation
    where columns(*) is not null
        and region in ('AMER', 'EMEA', 'APAC') and floor > 0 and allocated_workstations > 0
        and cost_per_workstation_month > 0 and not isnan(cost_per_workstation_month)
    union all
    select 'team_seating', (select count(*) from team_seating), count(*)
    from team_seating
    where columns(*) is not null
        and region in ('AMER', 'EMEA', 'APAC') and floor > 0 and seat_share between 0 and 1
),
key_sizes(source, size) as (
    select 'estate_floor', count(*) from estate_floor group by workplace_code, floor
    union all
    select 'hr_roster', count(*) from hr_roster group by emp_id
    union all
    select 'leave_requests', count(*) from leave_requests group by leave_id
    union all
    select 'travel_bookings', count(*) from travel_bookings group by booking_id
    union all
    select 'desk_bookings', count(*) from desk_bookings group by booking_id
    union all
    select 'assignments', count(*) from assignments group by assignment_id
    union all
    select 'public_holidays', count(*) from public_holidays group by country, holiday_date
    union all
    select 'desk_allocation', count(*) from desk_allocation group by dept_l4, workplace_code, floor
    union all
    select 'team_seating', count(*) from team_seating group by dept_l4, workplace_code, floor
)
select source, row_count,
       if(source = 'badge_taps', (select count(distinct local_date) from badge_taps), 1)
           as partition_count,
       row_count - valid_rows as invalid_rows, count(*) filter (size > 1) as repeated_keys,
       invalid_rows = 0 and repeated_keys = 0 as passed
from counts
left join key_sizes using (source)
group by source, row_count, valid_rows
