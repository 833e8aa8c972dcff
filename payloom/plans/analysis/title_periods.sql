WITH given AS (
    SELECT worker_ref_id, affected_from, min(worker_title) AS held
    FROM title
    WHERE strftime(try_cast(affected_from AS TIMESTAMP), '%Y-%m-%d %H:%M:%S') = affected_from
      AND length(affected_from) = 19 AND affected_from >= '0001'
    GROUP BY ALL
), starts AS (
    SELECT *, lag(held) OVER (PARTITION BY worker_ref_id ORDER BY affected_from) AS previous_title
    FROM given
    QUALIFY held IS DISTINCT FROM previous_title
)
SELECT worker_ref_id, affected_from::TIMESTAMP AS valid_from, held AS title,
       lead(affected_from::TIMESTAMP) OVER (PARTITION BY worker_ref_id ORDER BY affected_from) AS valid_to,
       previous_title
FROM starts
