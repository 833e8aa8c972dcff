WITH stamps(kind, worker_id, stamp) AS (
    SELECT 'joined', worker_id, joining_date FROM worker
    UNION ALL SELECT 'bonus', worker_ref_id, bonus_date FROM bonus
    UNION ALL SELECT 'title', worker_ref_id, affected_from FROM title
), firsts AS (
    SELECT worker_id,
           (min(stamp) FILTER (kind = 'joined'))::TIMESTAMP AS joined_at,
           (min(stamp) FILTER (kind = 'bonus'))::TIMESTAMP AS first_bonus_at,
           (min(stamp) FILTER (kind = 'title'))::TIMESTAMP AS first_title_at
    FROM stamps
    WHERE strftime(try_cast(stamp AS TIMESTAMP), '%Y-%m-%d %H:%M:%S') = stamp
      AND length(stamp) = 19 AND stamp >= '0001'
    GROUP BY worker_id
)
SELECT worker_id, department, joined_at, first_bonus_at, first_title_at,
       (joined_at::DATE - least(first_bonus_at, first_title_at)::DATE)::INTEGER AS days_early
FROM worker JOIN firsts USING (worker_id)
WHERE days_early > 0
