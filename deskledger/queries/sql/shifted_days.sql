select f.emp_id, f.local_date
from first_pass_labels f
join weekday_patterns p on p.emp_id = f.emp_id and p.weekday_mon0 = isodow(f.local_date) - 1
where f.label_first_pass = 'O1' and p.is_inferred_shift_offset and not p.is_habitual_weekday
