-- The summary, numbered in text order.
SELECT *, (row_number() OVER (ORDER BY risk_tier NULLS FIRST, dpd_bucket))::INTEGER AS sort_position FROM summary_cells
