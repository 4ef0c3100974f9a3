select *, desk_days_used / nullif(desk_days_held, 0) as utilisation,
       sum(desk_days_used) over peers / nullif(sum(desk_days_held) over peers, 0)
           as peer_utilisation
from (
    select region, workplace_code, sum(allocated_workstations)::bigint as desk_days_held,
           sum(desks_consumed)::bigint as desk_days_used
    from unit_daily_demand
    where is_demand_eligible_day
    group by region, workplace_code
)
window peers as (
    partition by region
    rows between unbounded preceding and unbounded following exclude current row
)
