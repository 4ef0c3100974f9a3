-- Each unit's busiest weekday as it looked after every number of weeks.
with days as (
    select d.*, (isodow(d.local_date) - 1)::int as weekday, h.week_number as history_weeks,
           count(distinct w.week_number) over (
               partition by dept_l4, workplace_code, floor, h.week_number
           ) as weeks_observed
    from unit_daily_demand d
    join calendar_weeks w using (iso_year_week)
    join calendar_weeks h on h.week_number >= w.week_number
    where d.is_demand_eligible_day
)
select history_weeks, dept_l4, workplace_code, floor, weeks_observed,
       weekday as peak_weekday, count(*) as weekday_n,
       sum(desks_consumed)::double / count(*) as weekday_mean,
       coalesce(stddev_samp(desks_consumed), 0) as weekday_sd,
       weekday_mean + 1.2815515655446008 * weekday_sd as parametric_demand,
       round(quantile_cont(desks_consumed, 0.9), 6) as empirical_demand
from days
group by history_weeks, dept_l4, workplace_code, floor, weeks_observed, weekday
qualify row_number() over (
    partition by history_weeks, dept_l4, workplace_code, floor order by weekday_mean desc, weekday
) = 1
