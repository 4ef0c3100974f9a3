select * exclude (badges) from floor_use_periods
