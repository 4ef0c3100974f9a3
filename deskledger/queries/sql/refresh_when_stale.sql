with feed as (select max(local_date) as as_of from badge_taps),
published as (
    select max((tap_ts_utc at time zone 'UTC') at time zone timezone)::date as latest
    from badge_taps
    join estate_floor using (workplace_code, floor)
    where local_date <= (select as_of - 7 from feed)
),
polls(poll, as_of, latest_date) as (
    select 1, (from feed), latest from published
    union all
    select 2, (from feed),
           if(latest >= (from feed), latest, (select max(date_day) from reporting_calendar))
    from published
)
select *, (as_of - latest_date)::int as lag_days,
       if(latest_date is null, 'empty', if(lag_days <= 0, 'current', 'stale')) as status,
       case status when 'empty' then 'bootstrap' when 'stale' then 'stale-' || latest_date end
           as run_key
from polls
