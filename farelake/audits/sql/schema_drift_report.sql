WITH files AS (
    SELECT landing_year, landing_month, file_id, lag(file_id) OVER (ORDER BY landing_year, landing_month) AS previous_id
    FROM drifted_files WHERE file_columns IS NOT NULL QUALIFY previous_id IS NOT NULL
),
counted AS (
    SELECT file_id, name, spelling, type, count(cells[position]) AS filled
    FROM drifted_columns LEFT JOIN drifted_rows USING (file_id) GROUP BY ALL
),
earlier AS (SELECT landing_year, landing_month, counted.* FROM files JOIN counted ON counted.file_id = previous_id),
later AS (SELECT landing_year, landing_month, counted.* FROM files JOIN counted USING (file_id))
SELECT landing_year, landing_month, name AS column_name,
       CASE WHEN earlier.file_id IS NULL THEN 'ADDED' WHEN later.file_id IS NULL THEN 'REMOVED' ELSE 'RETYPED' END
           AS change,
       earlier.type AS old_value, later.type AS new_value, coalesce(later.filled, earlier.filled) AS filled_cells
FROM earlier FULL JOIN later USING (landing_year, landing_month, name) WHERE earlier.type IS DISTINCT FROM later.type
UNION ALL
SELECT landing_year, landing_month, name, 'RESPELLED', earlier.spelling, later.spelling, later.filled
FROM earlier JOIN later USING (landing_year, landing_month, name) WHERE earlier.spelling != later.spelling
