select iso_year_week, (row_number() over (order by iso_year_week))::int as week_number
from reporting_calendar
group by iso_year_week
