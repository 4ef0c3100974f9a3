with figures as (
    select role, scope_value, count(is_row)::double as units,
           (count(*) filter (recoverable_workstations > 0))::double as units_to_resize,
           (count(*) filter (is_undersized))::double as undersized_units,
           coalesce(sum(columns('_workstations$|^monthly_saving$|^o[124]_')), 0)::double,
           sum(recoverable_workstations) / nullif(sum(allocated_workstations), 0) as recovery_rate
    from role_report_rows
    group by role, scope_value
)
select *
from figures unpivot include nulls (value for metric in (columns(* exclude (role, scope_value))))
where case role
    when 'department_lead' then metric = 'units' or metric like 'o%'
    when 'space_planner' then metric like '%units%' or metric = 'recoverable_workstations'
    else metric like '%_workstations' or metric in ('monthly_saving', 'recovery_rate')
end
