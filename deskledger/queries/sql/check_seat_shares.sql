select dept_l4, count(*) as units, round(sum(seat_share), 6) as share_sum,
       share_sum between 0.999 and 1.001 as passed
from team_seating
group by dept_l4
