with workplaces as (
    select city, region, workplace_code, sum(columns('_workstations$'))::bigint,
           round(sum(monthly_saving), 2) as monthly_saving
    from size_units
    group by city, region, workplace_code
),
avoidable as (
    select workplace_code, sum(o1_no_show + o2_unreported + o3_partial + o4_booked_not_used) as days
    from unit_demand_profile
    group by workplace_code
)
select workplaces.*,
       round_even(recoverable_workstations * 1e4 / nullif(allocated_workstations, 0), 0) / 1e4
           as recovery_rate,
       (1e3 - round_even(days * 1e3 / nullif(allocated_workstations, 0), 0)) / 1e3 as planned_share,
       round_even(days * 1e3 / nullif(allocated_workstations, 0), 0) / 1e3 as optimizable_share
from workplaces
join avoidable using (workplace_code)
