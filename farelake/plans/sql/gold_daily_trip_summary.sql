-- Without the processing time.
SELECT pickup_date, COLUMNS('^total_|^avg_'), pickup_year, pickup_month
FROM gold_figures WHERE source = 'landing' AND grain = 'day'
