select dept_l4, workplace_code, floor, first_day + days_in::int as local_date,
       count(*) as holders_away
from (
    select *, unnest(range(last_day - first_day + 1)) as days_in
    from (
        select dept_l4, workplace_code, floor, greatest(spell_start, hire_date) as first_day,
               least(spell_end, term_date) as last_day
        from absence_spells
        join hr_roster using (emp_id)
        where not is_free_sharing
    )
    where last_day - first_day + 1 >= 14
)
group by all
