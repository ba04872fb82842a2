-- The first twenty rows of the summary.
SELECT * EXCLUDE (sort_position) FROM portfolio_summary WHERE sort_position <= 20
