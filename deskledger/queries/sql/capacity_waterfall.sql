select step_order, step, round_even(round(coalesce(desks, 0), 9), 0)::bigint as desks
from (values
    (1, 'delivered', (select sum(delivered_workstations)::double from estate_floor)),
    (2, 'allocated', (select sum(allocated_workstations) from size_units)),
    (3, 'required', (select sum(required_workstations) from size_units)),
    (4, 'peak_demand', (select sum(percentile_demand) from size_units)),
    (5, 'mean_demand', (select sum(mean_demand) from unit_demand_profile)),
    (6, 'recoverable', (select sum(recoverable_workstations) from size_units))
) steps(step_order, step, desks)
