select d.emp_id, d.date_day as local_date, d.weekday_mon0, f.country,
       exists (
           from roster_office_weekdays w
           where w.emp_id = d.emp_id and w.team_weekday = d.weekday_mon0
       ) as is_team_office_day,
       exists (
           from public_holidays h where h.country = f.country and h.holiday_date = d.date_day
       ) as is_public_holiday,
       l.leave_id is not null as is_on_leave, l.leave_type,
       exists (
           from travel_days t where t.emp_id = d.emp_id and t.travel_date = d.date_day
       ) as is_on_travel,
       exists (
           from assignment_days a where a.emp_id = d.emp_id and a.assignment_date = d.date_day
       ) as is_on_assignment,
       exists (
           from desk_bookings b
           where b.emp_id = d.emp_id and b.booking_date = d.date_day and b.status = 'confirmed'
       ) as has_desk_booking,
       p.emp_id is not null as attended, p.hours_present, p.tap_workplace, p.tap_floor
from (
    select emp_id, workplace_code, floor,
           unnest((select list(c) from reporting_calendar c), recursive := true)
    from hr_roster
) d
left join estate_floor f using (workplace_code, floor)
left join leave_days l on l.emp_id = d.emp_id and l.leave_date = d.date_day
left join daily_presence p on p.emp_id = d.emp_id and p.local_date = d.date_day
