select * exclude (history_weeks, weeks_observed)
from peak_demand_by_history
where history_weeks = (select max(week_number) from calendar_weeks)
