with cells(source, column_name, cell) as (
    select 'badge_taps', * from (select columns(*)::varchar from badge_taps)
        unpivot include nulls (cell for column_name in (*))
    union all
    select 'estate_floor', * from (select columns(*)::varchar from estate_floor)
        unpivot include nulls (cell for column_name in (*))
    union all
    select 'hr_roster', * from (select columns(*)::varchar from hr_roster)
        unpivot include nulls (cell for column_name in (*))
    union all
    select 'public_holidays', * from (select columns(*)::varchar from public_holidays)
        unpivot include nulls (cell for column_name in (*))
    union all
    select 'leave_requests', * from (select columns(*)::varchar from leave_requests)
        unpivot include nulls (cell for column_name in (*))
    union all
    select 'travel_bookings', * from (select columns(*)::varchar from travel_bookings)
        unpivot include nulls (cell for column_name in (*))
    union all
    select 'assignments', * from (select columns(*)::varchar from assignments)
        unpivot include nulls (cell for column_name in (*))
    union all
    select 'desk_bookings', * from (select columns(*)::varchar from desk_bookings)
        unpivot include nulls (cell for column_name in (*))
    union all
    select 'desk_allocation', * from (select columns(*)::varchar from desk_allocation)
        unpivot include nulls (cell for column_name in (*))
    union all
    select 'team_seating', * from (select columns(*)::varchar from team_seating)
        unpivot include nulls (cell for column_name in (*))
),
verdicts as (
    select source, column_name, 'not_null' as rule, cell is not null as holds
    from cells where column_name <> 'term_date'
    union all
    select source, column_name, 'allowed', list_contains(choices, cell)
    from cells
    join (values
        ('region', ['AMER', 'EMEA', 'APAC']),
        ('direction', ['in', 'out']),
        ('leave_type', ['annual', 'sick', 'parental', 'unpaid', 'comp']),
        ('status', ['approved', 'pending', 'cancelled']),
        ('booking_status', ['confirmed', 'cancelled'])
    ) lists(column_name, choices) using (column_name)
    where source <> 'desk_bookings'
    union all
    select source, column_name, 'positive', try_cast(cell as double) > 0 and cell <> 'nan'
    from cells
    where column_name in ('floor', 'cost_per_workstation_month', 'allocated_workstations')
    union all
    select source, column_name, 'non_negative', try_cast(cell as double) >= 0
    from cells where column_name in ('delivered_workstations', 'free_sharing_workstations')
    union all
    select source, column_name, 'zero_to_one', try_cast(cell as double) between 0 and 1
    from cells where column_name = 'seat_share'
)
select source, column_name, rule, count(*) filter (not holds) as violations,
       violations = 0 as passed
from verdicts
group by source, column_name, rule
