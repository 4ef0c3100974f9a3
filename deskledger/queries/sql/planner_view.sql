select dept_l4, workplace_code, floor, p.city, p.region, headcount,
       p.allocated_workstations, required_workstations, recoverable_workstations,
       percentile_demand, peak_demand, mean_demand, weeks_observed,
       has_sufficient_evidence, is_undersized, monthly_saving, recovery_rate
from size_units
join unit_demand_profile p using (dept_l4, workplace_code, floor)
