select history_weeks, estimator, dept_l4, workplace_code, floor, dept_l1, city, region,
       allocated_workstations,
       if(estimator = 'parametric', parametric_demand, empirical_demand) as percentile_demand,
       greatest(ceil(percentile_demand * (1 + 0.1::double)), 1)::bigint as required_workstations,
       weeks_observed >= 2 as has_sufficient_evidence,
       if(has_sufficient_evidence, greatest(allocated_workstations - required_workstations, 0), 0)
           as recoverable_workstations,
       round_even(recoverable_workstations * cost_per_workstation_month * 100, 0) / 100
           as monthly_saving,
       round_even(recoverable_workstations * 1e4 / nullif(allocated_workstations, 0), 0) / 1e4
           as recovery_rate,
       required_workstations > allocated_workstations as is_undersized
from (select *, unnest(['parametric', 'empirical']) as estimator from peak_demand_by_history)
join desk_allocation using (dept_l4, workplace_code, floor)
