with checked as (
    select (select sum(row_count)::bigint from load_raw_sources) as source_rows,
           (select count(*) from load_raw_sources where not passed) as failed_sources,
           count(*) as employee_days, count(*) - count(label) as unlabelled_days,
           (select count(*) from orphan_allocations) as orphan_units
    from label_employee_days
)
select *, employee_days > 0 and unlabelled_days = 0 and orphan_units = 0 as blocking_checks_passed,
       (select recoverable_workstations from recovery_totals) as recoverable_workstations,
       (select monthly_saving from recovery_totals) as monthly_saving,
       (select label_accuracy from export_grade where estimator = 'parametric') as label_accuracy,
       (select within_tolerance from export_grade where estimator = 'parametric')
           as within_tolerance,
       (select count(*) from weekly_role_reports) as reports
from checked
