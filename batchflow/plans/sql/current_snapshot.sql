-- include: daily_state
SELECT * EXCLUDE (state_rank, current_rank) FROM current
