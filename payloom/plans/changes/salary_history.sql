WITH points AS (
    SELECT worker_id, NULL::TIMESTAMP AS valid_from, salary FROM worker
    UNION ALL
    SELECT worker_id, changed_at, arg_max(salary, change_id)
    FROM worker_changes SEMI JOIN worker USING (worker_id)
    WHERE kind = 'update' AND salary IS NOT NULL
    GROUP BY ALL
), starts AS (
    FROM points
    QUALIFY salary IS DISTINCT FROM lag(salary) OVER (PARTITION BY worker_id ORDER BY valid_from NULLS FIRST)
)
SELECT worker_id, (row_number() OVER career)::INTEGER AS period_no, salary, valid_from,
       lead(valid_from) OVER career AS valid_to
FROM starts
WINDOW career AS (PARTITION BY worker_id ORDER BY valid_from NULLS FIRST)
