select label_class, coalesce(label, 'total') as label, label_reason, count(*) as employee_days,
       round_even(count(*) * 1e4 / (select count(*) from label_employee_days), 0) / 1e4 as share
from label_employee_days
group by grouping sets ((label_class, label, label_reason), (label_class))
