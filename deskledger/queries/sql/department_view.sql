select p.dept_l1, dept_l2, dept_l3, dept_l4, workplace_code, floor, headcount,
       p.allocated_workstations, required_workstations, recoverable_workstations,
       columns('^o[1-4]_'), recovery_rate
from size_units
join unit_demand_profile p using (dept_l4, workplace_code, floor)
