with nodes as (
    select depth::int as depth, [dept_l1, dept_l2, dept_l3, dept_l4][1:depth] as path,
           count(distinct emp_id) as employees,
           count(distinct emp_id) filter (label = 'O2') as recurring_employees,
           count(*) filter (label_class = 'attended') as attended_days,
           count(*) filter (label_class = 'planned') as planned_days,
           count(*) filter (label_class = 'optimizable') as optimizable_days,
           optimizable_days / count(*) as optimizable_share
    from (select *, unnest(range(5)) as depth from hr_roster)
    join label_employee_days using (emp_id, dept_l4)
    group by 1, 2
)
select n.depth, n.path[1] as dept_l1, n.path[2] as dept_l2, n.path[3] as dept_l3,
       n.path[4] as dept_l4, n.* exclude (depth, path), p.optimizable_share as parent_share
from nodes n
left join nodes p on p.depth = n.depth - 1 and p.path = array_pop_back(n.path)
