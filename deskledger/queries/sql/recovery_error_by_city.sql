select estimator, city,
       coalesce(sum(recoverable_workstations), 0)::bigint as recovered,
       round(coalesce(sum(monthly_saving), 0), 2) as recovered_saving,
       coalesce(max(planted), 0) as planted, coalesce(max(planted_saving), 0) as planted_saving,
       round_even((recovered - max(planted)) * 1e3 / nullif(max(planted), 0), 0) / 1e3 as error
from units_sized_by_estimator
full join (
    select *, unnest(['parametric', 'empirical']) as estimator from audited_excess_by_city
) using (estimator, city)
group by 1, 2
