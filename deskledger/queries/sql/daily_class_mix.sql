select local_date,
       count(*) filter (label_class = 'attended') as attended,
       count(*) filter (label_class = 'planned') as planned,
       count(*) filter (label_class = 'optimizable') as optimizable
from label_employee_days
group by local_date
