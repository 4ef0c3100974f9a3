with recursive seats as (select * from team_seating where seat_share > 0),
reach(dept_l4, other) as (
    select dept_l4, dept_l4 from seats
    union
    select r.dept_l4, b.dept_l4
    from reach r
    join seats a on a.dept_l4 = r.other
    join seats b on b.workplace_code = a.workplace_code and b.floor = a.floor
),
members as (select dept_l4, min(other) as cluster_id from reach group by dept_l4)
select distinct dept_l4, cluster_id,
       count(distinct dept_l4) over cluster as cluster_teams,
       count(distinct (workplace_code, floor)) over cluster as cluster_floors,
       count(distinct workplace_code) over cluster as cluster_workplaces
from members
join seats using (dept_l4)
window cluster as (partition by cluster_id)
