select city,
       (row_number() over (
           partition by city order by recoverable_workstations desc, dept_l4, workplace_code, floor
       ))::int as position,
       dept_l4, workplace_code, floor, columns('_workstations$'), monthly_saving
from size_units
where recoverable_workstations >= 3
