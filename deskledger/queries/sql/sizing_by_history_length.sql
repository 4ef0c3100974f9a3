select history_weeks, estimator, count(dept_l4) as units,
       count(*) filter (has_sufficient_evidence) as units_with_evidence,
       coalesce(sum(columns(['required_workstations', 'recoverable_workstations'])), 0)::bigint,
       round(coalesce(sum(monthly_saving), 0), 2) as monthly_saving,
       count(*) filter (is_undersized) as undersized_units
from (
    select week_number as history_weeks, unnest(['parametric', 'empirical']) as estimator
    from calendar_weeks
)
left join units_sized_by_history using (history_weeks, estimator)
group by history_weeks, estimator
