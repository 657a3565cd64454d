WITH calendar AS (
    SELECT released_on, lag(released_on) OVER by_date AS previous_release,
           lead(released_on) OVER by_date AS next_release
    FROM releases WINDOW by_date AS (ORDER BY released_on)
),
marked AS (
    SELECT *, lag((released_on, borough, zone, service_zone)) OVER (PARTITION BY location_id ORDER BY released_on)
              IS DISTINCT FROM (previous_release, borough, zone, service_zone) AS starts_run
    FROM release_zones JOIN calendar USING (released_on)
),
numbered AS (
    SELECT *, (sum(starts_run::int) OVER (PARTITION BY location_id ORDER BY released_on))::int AS version FROM marked
)
SELECT location_id, version, borough, zone, service_zone,
       min(released_on) AS valid_from, last(next_release ORDER BY released_on) AS valid_to
FROM numbered GROUP BY ALL
