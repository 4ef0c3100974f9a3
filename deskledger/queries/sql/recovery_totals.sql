select 0.9::double as percentile, 0.1::double as buffer, 'parametric' as estimator,
       count(*) as units, count(*) filter (has_sufficient_evidence) as units_with_evidence,
       coalesce(sum(columns('_workstations$')), 0)::bigint,
       round_even(sum(recoverable_workstations) * 1e4 / nullif(sum(allocated_workstations), 0), 0)
           / 1e4 as recovery_rate,
       round(coalesce(sum(monthly_saving), 0), 2) as monthly_saving,
       count(*) filter (is_undersized) as undersized_units
from size_units
