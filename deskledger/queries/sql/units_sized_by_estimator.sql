select * exclude (history_weeks)
from units_sized_by_history
where history_weeks = (select max(week_number) from calendar_weeks)
