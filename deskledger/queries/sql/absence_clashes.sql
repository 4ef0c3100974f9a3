select emp_id, winner.kind as winner_kind, winner.id as winner_id,
       loser.kind as loser_kind, loser.id as loser_id,
       greatest(winner.start_date, loser.start_date) as overlap_start,
       least(winner.end_date, loser.end_date) as overlap_end,
       overlap_end - overlap_start + 1 as overlap_days
from absence_spans winner
join absence_spans loser using (emp_id)
where winner.standing < loser.standing and overlap_days > 0
