with grid as (
    -- Each percentile with its standard normal quantile.
    select percentile::double as percentile, z::double as z,
           unnest([0, 0.05, 0.10, 0.15, 0.20]::double[]) as buffer
    from (values
        (0.75, 0.6744897501960817), (0.80, 0.8416212335729144), (0.85, 1.0364333894937894),
        (0.90, 1.2815515655446008), (0.95, 1.6448536269514715), (0.99, 2.3263478740408408)
    ) quantiles(percentile, z)
),
sized as (
    select percentile, buffer, allocated_workstations as held, cost_per_workstation_month as cost,
           greatest(ceil((weekday_mean + z * weekday_sd) * (1 + buffer)), 1) as needed,
           if(weeks_observed >= 2, greatest(held - needed, 0), 0) as spare
    from (
        select *, unnest((select list(g) from grid g), recursive := true) from peak_weekday_demand
    )
    join unit_demand_profile using (dept_l4, workplace_code, floor)
)
select percentile, buffer, coalesce(sum(spare), 0)::bigint as recoverable_workstations,
       round_even(sum(spare) * 1e4 / nullif(sum(held), 0), 0) / 1e4 as recovery_rate,
       coalesce(sum(round_even(spare * cost * 100, 0)), 0) / 100 as monthly_saving,
       count(*) filter (needed > held) as undersized_units
from grid
left join sized using (percentile, buffer)
group by percentile, buffer
