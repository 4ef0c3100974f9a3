select *, (row_number() over (partition by role order by scope_value))::int as position
from (
    select 'regional_lead' as role, 'region' as scope_column, region as scope_value
    from workplace_dimension
    union
    select 'space_planner', 'city', city from workplace_dimension
    union
    select 'department_lead', 'dept_l1', dept_l1 from hr_roster
)
