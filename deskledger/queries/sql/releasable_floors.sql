with floors as (
    select f.workplace_code, f.floor, f.delivered_workstations,
           (
               select coalesce(sum(
                   if(u.has_sufficient_evidence, u.required_workstations, a.allocated_workstations)
               ), 0)::bigint
               from desk_allocation a
               left join size_units u using (dept_l4, workplace_code, floor)
               where a.workplace_code = f.workplace_code
           ) as desks_needed,
           (sum(delivered_workstations) over (partition by workplace_code order by floor))::bigint
               - f.delivered_workstations as desks_below,
           f.cost_per_workstation_month as cost
    from estate_floor f
)
select * exclude (cost), desks_below >= desks_needed as is_releasable,
       if(is_releasable, delivered_workstations * cost, 0) as monthly_saving
from floors
