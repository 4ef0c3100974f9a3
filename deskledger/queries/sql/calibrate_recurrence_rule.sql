with counts as (
    select baseline_multiple,
           count(*) filter (is_flagged) as flagged,
           count(*) filter (is_flagged and truth_label = 'O2') as true_positive,
           count(*) filter (truth_label = 'O2') as actual
    from (
        select *, no_shows_in_window >= 3 and no_shows_in_window / office_days_in_window
                      >= baseline_multiple * team_no_show_rate as is_flagged
        from (select unnest([1.0, 1.2, 1.4, 1.6, 1.8, 2.0]::double[]) as baseline_multiple)
        left join audited_days on label in ('O1', 'O2')
    )
    group by baseline_multiple
)
select * exclude (actual),
       coalesce(round_even(true_positive * 1e3 / nullif(flagged, 0), 0) / 1e3, 0) as "precision",
       coalesce(round_even(true_positive * 1e3 / nullif(actual, 0), 0) / 1e3, 0) as recall,
       coalesce(round_even(true_positive * 2e3 / nullif(flagged + actual, 0), 0) / 1e3, 0) as f1,
       row_number() over (order by f1 desc, baseline_multiple) = 1 as is_best
from counts
