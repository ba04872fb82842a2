-- The number of rows in each output of the whole job.
SELECT 'quarantine/borrowers' AS output_name, count(*) AS row_count FROM quarantine_borrowers
UNION ALL SELECT 'quarantine/facilities', count(*) FROM quarantine_facilities
UNION ALL SELECT 'quarantine/transactions', count(*) FROM quarantine_transactions
UNION ALL SELECT 'feature_table', count(*) FROM feature_table
UNION ALL SELECT 'scored_portfolio', count(*) FROM labelled_features WHERE split = 'test'
UNION ALL SELECT 'portfolio_summary', count(DISTINCT (risk_tier, dpd_bucket)) FROM labelled_features WHERE split = 'test'
