select truth_label, label, count(emp_id) as employee_days,
       coalesce(employee_days / nullif(sum(employee_days) over (partition by truth_label), 0), 0)
           as share_of_truth
from (
    select label, unnest((select list(label) from label_catalogue)) as truth_label
    from label_catalogue
)
left join audited_days using (truth_label, label)
group by truth_label, label
