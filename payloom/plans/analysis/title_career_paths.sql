WITH RECURSIVE given AS (
    SELECT worker_ref_id, affected_from, min(worker_title) AS held
    FROM title
    WHERE strftime(try_cast(affected_from AS TIMESTAMP), '%Y-%m-%d %H:%M:%S') = affected_from
      AND length(affected_from) = 19 AND affected_from >= '0001'
    GROUP BY ALL
), steps AS (
    SELECT worker_ref_id, held AS to_title,
           lag(held) OVER (PARTITION BY worker_ref_id ORDER BY affected_from) AS from_title
    FROM given
), moves AS (
    SELECT from_title, to_title, count(DISTINCT worker_ref_id) AS workers
    FROM steps
    WHERE from_title <> to_title
    GROUP BY ALL
), walks AS (
    SELECT from_title, to_title, 1 AS hops FROM moves
    UNION
    SELECT walks.from_title, moves.to_title, hops + 1
    FROM walks JOIN moves ON moves.from_title = walks.to_title
    WHERE hops < (SELECT count(DISTINCT to_title) FROM moves)
)
SELECT from_title, to_title, min(hops) AS min_moves, coalesce(min(workers), 0) AS direct_workers
FROM walks LEFT JOIN moves USING (from_title, to_title)
WHERE from_title <> to_title
GROUP BY ALL
