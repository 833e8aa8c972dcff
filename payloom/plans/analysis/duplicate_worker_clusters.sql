WITH RECURSIVE dated AS (
    FROM worker
    WHERE strftime(try_cast(joining_date AS TIMESTAMP), '%Y-%m-%d %H:%M:%S') = joining_date
      AND length(joining_date) = 19 AND joining_date >= '0001'
), links AS (
    SELECT a.worker_id, b.worker_id AS other_id
    FROM dated a JOIN dated b USING (joining_date)
    WHERE (a.first_name = b.first_name AND a.first_name <> '')::INTEGER
        + (a.last_name = b.last_name AND a.last_name <> '')::INTEGER
        + (a.salary = b.salary)::INTEGER >= 2
), reached AS (
    FROM links
    UNION
    SELECT reached.worker_id, links.other_id FROM reached JOIN links ON links.worker_id = reached.other_id
)
SELECT worker_id, min(other_id) AS cluster_id, count(*) AS cluster_size
FROM reached
GROUP BY worker_id
HAVING cluster_size >= 2
