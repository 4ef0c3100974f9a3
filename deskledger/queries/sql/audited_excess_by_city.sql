select city, sum(truth_excess_workstations)::bigint as planted,
       round_even(sum(truth_excess_workstations * cost_per_workstation_month) * 100, 0) / 100
           as planted_saving
from allocation_truth
group by city
