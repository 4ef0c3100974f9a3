-- Every report with its rows; a report without any has one row in which is_row is null.
select *
from (
    select role, scope_value from role_scope_values union all select 'executive', 'all'
)
left join (
    select 'executive' as role, 'all' as scope_value, true as is_row, * from executive_view
    union all by name
    select 'regional_lead' as role, region as scope_value, true as is_row, * from regional_view
    union all by name
    select 'department_lead' as role, dept_l1 as scope_value, true as is_row, * from department_view
    union all by name
    select 'space_planner' as role, city as scope_value, true as is_row, * from planner_view
) using (role, scope_value)
