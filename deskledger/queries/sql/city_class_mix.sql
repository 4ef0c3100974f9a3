select c.region, city, count(*) as employee_days,
       count(*) filter (label_class = 'attended') / count(*) as attended_share,
       count(*) filter (label_class = 'planned') / count(*) as planned_share,
       count(*) filter (label_class = 'optimizable') / count(*) as optimizable_share
from (select distinct region, city from size_units) c
join hr_roster using (city)
join label_employee_days using (emp_id)
group by c.region, city
