select dept_l1,
       (row_number() over (
           partition by dept_l1 order by o1_no_show desc, dept_l4, workplace_code, floor
       ))::int as position,
       dept_l4, workplace_code, floor, headcount, o1_no_show, o2_unreported, o4_booked_not_used
from unit_demand_profile
