select emp_id, min(start_date) as spell_start, max(end_date) as spell_end,
       spell_end - spell_start + 1 as spell_days,
       count(*) filter (kind = 'leave') as leaves, count(*) filter (kind = 'travel') as trips,
       count(*) filter (kind = 'assignment') as postings
from (
    select *,
           count(*) filter (start_date - covered_until - 1 > 2)
               over (partition by emp_id order by start_date, standing) as spell_number
    from (
        select *,
               max(end_date) over (
                   partition by emp_id order by start_date, standing
                   rows between unbounded preceding and 1 preceding
               ) as covered_until
        from absence_spans
    )
)
group by emp_id, spell_number
