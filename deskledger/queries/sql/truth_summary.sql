select 'label' as section, truth_label as name, count(*) as amount,
       round_even(amount * 1e5 / sum(amount) over (), 0) / 1e5 as share,
       null::double as monthly_saving
from employee_day_truth
group by truth_label
union all
select 'cause', truth_excess_cause, sum(truth_excess_workstations)::bigint, null, null
from allocation_truth
group by truth_excess_cause
union all
select 'city', city, planted, null, planted_saving from audited_excess_by_city
union all
select 'total', 'all', coalesce(sum(planted), 0)::bigint, null,
       round(coalesce(sum(planted_saving), 0), 2)
from audited_excess_by_city
