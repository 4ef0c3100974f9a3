select estimator, dept_l4, workplace_code, floor, percentile_demand, required_workstations,
       recoverable_workstations, monthly_saving, is_undersized
from units_sized_by_estimator
