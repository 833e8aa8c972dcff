WITH cleaned AS (
    SELECT try_cast(regexp_extract(worker_ref_id, '^[ "]*([+-]?[0-9]+)[ "]*$', 1) AS BIGINT) AS id,
           try_cast(regexp_extract(bonus_amount, '^[ "]*([+-]?[0-9]+)[ "]*$', 1) AS BIGINT) AS amount,
           trim(bonus_date, ' "') AS stamp,
           try_cast(stamp AS TIMESTAMP) AS paid_at,
           received_at > paid_at + INTERVAL 30 DAY AS is_late
    FROM bonus_raw
)
SELECT date_trunc('week', paid_at)::DATE AS week_start,
       count(*) FILTER (NOT is_late) AS payments,
       coalesce(sum(amount) FILTER (NOT is_late), 0)::BIGINT AS total_bonus,
       count(*) FILTER (is_late) AS late_payments,
       coalesce(sum(amount) FILTER (is_late), 0)::BIGINT AS late_bonus
FROM cleaned
WHERE id IS NOT NULL AND amount IS NOT NULL
  AND strftime(try_cast(stamp AS TIMESTAMP), '%Y-%m-%d %H:%M:%S') = stamp
  AND length(stamp) = 19 AND stamp >= '0001'
GROUP BY ALL
