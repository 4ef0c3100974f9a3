select * from badge_conflicts
