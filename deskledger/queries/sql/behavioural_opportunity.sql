select dept_l4, workplace_code, floor, city, o1_no_show, o4_booked_not_used,
       0.35::double * (o1_no_show / eligible_days) + 0.5 * (o4_booked_not_used / eligible_days)
           as behavioural_desks,
       round_even(behavioural_desks * cost_per_workstation_month * 100, 0) / 100
           as behavioural_monthly_value
from unit_demand_profile
