SELECT worker_ref_id, count(*) AS payments_estimate, (sum(count(*)) OVER ())::BIGINT AS total_payments
FROM bonus
GROUP BY worker_ref_id
QUALIFY 500 * payments_estimate >= total_payments
