select city, count(*) as units, sum(columns('_workstations$'))::bigint,
       round(sum(monthly_saving), 2) as monthly_saving,
       count(*) filter (is_undersized) as undersized_units,
       round_even(sum(recoverable_workstations) * 1e4 / nullif(sum(allocated_workstations), 0), 0)
           / 1e4 as recovery_rate
from size_units
group by city
