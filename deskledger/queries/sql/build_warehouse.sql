select layer, coalesce(name, 'total') as dataset, sum(size)::bigint as row_count
from (values
    ('staging', 'estate_floor', (select count(*) from estate_floor)),
    ('staging', 'hr_roster', (select count(*) from hr_roster)),
    ('staging', 'public_holidays', (select count(*) from public_holidays)),
    ('staging', 'leave_requests', (select count(*) from leave_requests)),
    ('staging', 'travel_bookings', (select count(*) from travel_bookings)),
    ('staging', 'assignments', (select count(*) from assignments)),
    ('staging', 'desk_bookings', (select count(*) from desk_bookings)),
    ('staging', 'desk_allocation', (select count(*) from desk_allocation)),
    ('staging', 'roster_office_weekdays', (select count(*) from roster_office_weekdays)),
    ('staging', 'tap_business_dates', (select count(*) from tap_business_dates)),
    ('intermediate', 'reporting_calendar', (select count(*) from reporting_calendar)),
    ('intermediate', 'leave_days', (select count(*) from leave_days)),
    ('intermediate', 'travel_days', (select count(*) from travel_days)),
    ('intermediate', 'assignment_days', (select count(*) from assignment_days)),
    ('intermediate', 'daily_presence', (select count(*) from daily_presence)),
    ('intermediate', 'first_pass_labels', (select count(*) from first_pass_labels)),
    ('intermediate', 'weekday_patterns', (select count(*) from weekday_patterns)),
    ('intermediate', 'label_employee_days', (select count(*) from label_employee_days)),
    ('marts', 'workplace_dimension', (select count(*) from workplace_dimension)),
    ('marts', 'employee_dimension', (select count(*) from employee_dimension)),
    ('marts', 'segmentation_daily', (select count(*) from segmentation_daily)),
    ('marts', 'unit_daily_demand', (select count(*) from unit_daily_demand))
) sizes(layer, name, size)
group by layer, rollup (name)
