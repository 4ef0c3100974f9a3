select (row_number() over (order by recoverable_workstations desc, city))::int as position,
       city, recoverable_workstations, monthly_saving, recovery_rate
from export_city_recovery
qualify position <= 6
