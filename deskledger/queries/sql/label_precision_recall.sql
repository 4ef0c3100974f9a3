select c.label,
       (sum(employee_days) filter (m.truth_label = c.label))::bigint as planted,
       (sum(employee_days) filter (m.label = c.label))::bigint as predicted,
       (sum(employee_days) filter (m.label = m.truth_label))::bigint as correct,
       round_even(correct * 1e3 / nullif(planted, 0), 0) / 1e3 as recall,
       round_even(correct * 1e3 / nullif(predicted, 0), 0) / 1e3 as "precision",
       coalesce(recall < 0.9, false) as is_weak
from label_catalogue c
join label_confusion_matrix m on c.label in (m.label, m.truth_label)
group by c.label
