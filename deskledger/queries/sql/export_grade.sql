with accuracies as (
    select count(*) filter (label = truth_label) * 1e4 / nullif(count(*) filter (
               truth_label in (select label from label_catalogue)
           ), 0) as of_labels,
           count(*) filter (label_class = case
               when truth_label = 'ATTENDED' then 'attended'
               when truth_label like 'O%' then 'optimizable'
               else 'planned'
           end) * 1e4 / nullif(count(*), 0) as of_classes
    from audited_days
),
targets as (
    select amount as planted, monthly_saving as planted_saving,
           unnest(['parametric', 'empirical']) as estimator
    from truth_summary
    where section = 'total'
)
select estimator,
       (select coalesce(round_even(of_labels, 0), 0) / 1e4 from accuracies) as label_accuracy,
       (select coalesce(round_even(of_classes, 0), 0) / 1e4 from accuracies) as class_accuracy,
       planted as planted_workstations,
       coalesce(sum(recoverable_workstations), 0)::bigint as recovered_workstations,
       round_even((recovered_workstations - planted) * 1e4 / greatest(planted, 1), 0) / 1e4
           as error,
       planted_saving as planted_monthly_saving,
       round(coalesce(sum(monthly_saving), 0), 2) as recovered_monthly_saving,
       round_even(recovered_workstations * 1e4 / nullif(sum(allocated_workstations), 0), 0) / 1e4
           as recovery_rate,
       count(*) filter (is_undersized) as undersized_units,
       abs(error) <= 0.1 as within_tolerance
from targets
left join units_sized_by_estimator using (estimator)
group by estimator, planted, planted_saving
