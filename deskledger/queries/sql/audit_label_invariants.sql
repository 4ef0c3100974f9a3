with days as (
    select 'computed' as label_set, * from label_employee_days
    union all by name
    select 'truth' as label_set, * exclude (truth_label) replace (truth_label as label)
    from audited_days
),
verdicts as (
    select label_set, unnest([
        {'rule': 'labelled', 'applies': true,
         'holds': label in (select label from label_catalogue)},
        {'rule': 'employment', 'applies': local_date < hire_date or local_date > term_date,
         'holds': label in ('P6', 'P7')},
        {'rule': 'holiday_over_leave', 'applies': is_public_holiday and is_on_leave,
         'holds': label in ('P2', 'P6', 'P7')},
        {'rule': 'presence_over_schedule', 'applies': attended, 'holds': label not in ('P5', 'P8')},
        {'rule': 'short_visit', 'applies': label = 'O3', 'holds': days.hours_present < 2.5},
        {'rule': 'booking', 'applies': label = 'O4', 'holds': has_desk_booking},
        {'rule': 'recurrence', 'applies': label = 'O2',
         'holds': no_shows_in_window >= 3
             and no_shows_in_window / office_days_in_window >= 1.8::double * team_no_show_rate},
        {'rule': 'office_day', 'applies': label in ('O1', 'O2', 'O4'), 'holds': is_team_office_day}
    ], recursive := true)
    from days
    join employee_day_evidence using (emp_id, local_date)
    join hr_roster using (emp_id)
)
select label_set, rule, count(*) filter (applies) as rows_checked,
       count(*) filter (applies and holds is not true) as violations, violations = 0 as passed
from verdicts
group by label_set, rule
