SELECT pickup_date, COLUMNS('^total_|^avg_') FROM gold_figures WHERE source = 'feed' AND grain = 'day'
