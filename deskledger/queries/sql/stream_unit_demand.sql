select dept_l4, workplace_code, floor, local_date, desks_consumed, allocated_workstations,
       desks_consumed > allocated_workstations as is_over_allocation
from unit_daily_demand
where desks_consumed > 0
