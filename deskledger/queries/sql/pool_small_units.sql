with small as (
    select u.*
    from size_units u
    join unit_demand_profile p using (dept_l4, workplace_code, floor)
    where p.headcount <= 6
),
pool_days as (
    select workplace_code, local_date, sum(desks_consumed)::double as demand
    from unit_daily_demand
    semi join small using (dept_l4, workplace_code, floor)
    group by all
    having bool_or(is_demand_eligible_day)
),
pool_peaks as (
    select workplace_code, sum(demand) / count(*) as mean, coalesce(stddev_samp(demand), 0) as sd
    from pool_days
    group by workplace_code, isodow(local_date)
    qualify row_number() over (
        partition by workplace_code order by mean desc, isodow(local_date)
    ) = 1
)
select workplace_code, count(*) as units,
       sum(allocated_workstations)::bigint as allocated_workstations,
       sum(required_workstations)::bigint as required_separately,
       greatest(ceil((mean + 1.2815515655446008 * sd) * (1 + 0.1::double)), 1)::bigint
           as required_pooled,
       required_separately - required_pooled as desks_saved
from small
join pool_peaks using (workplace_code)
group by workplace_code, mean, sd
having count(*) >= 2
