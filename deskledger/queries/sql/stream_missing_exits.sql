select * from missing_exits
