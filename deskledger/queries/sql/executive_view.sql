select city, (select min(region) from size_units u where u.city = c.city) as region,
       columns('_workstations$'), monthly_saving, recovery_rate
from export_city_recovery c
