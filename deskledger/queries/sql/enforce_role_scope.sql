with grants(role, dataset, visible_columns) as (values
    ('executive', 'units', 'city,region,DESKS,monthly_saving,recovery_rate'),
    ('executive', 'cities', 'city,DESKS,monthly_saving,recovery_rate'),
    ('regional_lead', 'units', 'city,region,workplace_code,DESKS,monthly_saving,recovery_rate'),
    ('regional_lead', 'cities', null),
    ('department_lead', 'units', 'dept_l1,dept_l4,workplace_code,floor,DESKS,recovery_rate'),
    ('department_lead', 'cities', null),
    ('space_planner', 'units', 'dept_l4,workplace_code,floor,city,region,DESKS,percentile_demand,'
        || 'has_sufficient_evidence,is_undersized,monthly_saving,recovery_rate'),
    ('space_planner', 'cities', 'city,DESKS,monthly_saving,recovery_rate')
),
requests as (
    select role, scope_value, true as is_scoped from role_scope_values
    union
    select role, '(none)', role = 'executive' from grants
),
served as (
    select 'units' as dataset, region, dept_l1, city from size_units
    union all
    select 'cities', null, null, city from export_city_recovery
)
select role, dataset, scope_value, is_scoped and g.visible_columns is not null as granted,
       if(granted, count(s.city) filter (case role
           when 'executive' then true
           when 'regional_lead' then s.region = scope_value
           when 'department_lead' then s.dept_l1 = scope_value
           else s.city = scope_value
       end), null) as row_count,
       if(granted, replace(
           g.visible_columns, 'DESKS',
           'allocated_workstations,required_workstations,recoverable_workstations'
       ), null) as visible_columns
from requests
join grants g using (role)
left join served s using (dataset)
group by role, dataset, scope_value, is_scoped, g.visible_columns
