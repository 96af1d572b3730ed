-- The daily metrics of the raw table as it is.
SELECT *, CASE WHEN symbol LIKE '%.NS' THEN 'IN' ELSE 'US' END AS market
FROM daily_states
WHERE state = 'present'
