with grade as (select * from export_grade where estimator = 'parametric')
select 'class_accuracy' as claim, class_accuracy::double as observed, observed >= 0.98 as passed
from grade
union all
select 'label_accuracy', label_accuracy, label_accuracy >= 0.95 from grade
union all
select 'parametric_error', abs(error), abs(error) <= 0.1 from grade
union all
select 'empirical_error', abs(error), abs(error) > (select abs(error) from grade)
from export_grade
where estimator = 'empirical'
union all
select 'planted_workstations', planted_workstations, planted_workstations > 0 from grade
union all
select 'recall_' || label, recall, coalesce(recall >= 0.99, false)
from label_precision_recall
where label in ('P1', 'P2', 'P3', 'P4', 'P6', 'P7', 'O3', 'O4')
union all
select 'best_multiple', baseline_multiple, baseline_multiple = 1.8
from calibrate_recurrence_rule
where is_best
union all
select 'monthly_saving', monthly_saving, monthly_saving > 0 from recovery_totals
union all
select 'saving_per_desk', monthly_saving / greatest(recoverable_workstations, 1) as per_desk,
       per_desk > 100 and per_desk < 5000
from recovery_totals
