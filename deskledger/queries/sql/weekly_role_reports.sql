select role, scope_value, (select max(date_day) from reporting_calendar) as report_date,
       count(is_row) as row_count,
       coalesce(sum(recoverable_workstations), 0)::bigint as recoverable_workstations
from role_report_rows
group by role, scope_value
