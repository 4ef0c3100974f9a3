select dept_l4, workplace_code, floor, city, allocated_workstations, cost_per_workstation_month
from desk_allocation
anti join unit_daily_demand using (dept_l4, workplace_code, floor)
