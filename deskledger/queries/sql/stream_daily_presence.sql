select * from daily_presence
