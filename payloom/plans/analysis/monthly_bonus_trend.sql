WITH payments AS (
    FROM bonus
    WHERE strftime(try_cast(bonus_date AS TIMESTAMP), '%Y-%m-%d %H:%M:%S') = bonus_date
      AND length(bonus_date) = 19 AND bonus_date >= '0001'
), months AS (
    SELECT department, bonus_date[1:7] AS month, try_cast(bonus_date[1:4] AS INTEGER) AS year,
           count(*) AS payments, sum(bonus_amount)::BIGINT AS total_bonus
    FROM payments JOIN worker ON worker_ref_id = worker_id
    GROUP BY ALL
)
SELECT this.department, this.month, this.payments, this.total_bonus,
       (sum(this.total_bonus) OVER calendar_year)::BIGINT AS year_to_date,
       earlier.total_bonus AS prior_year_total
FROM months this
LEFT JOIN months earlier
    ON earlier.department = this.department AND earlier.year = this.year - 1
   AND earlier.month[6:7] = this.month[6:7]
WINDOW calendar_year AS (PARTITION BY this.department, this.year ORDER BY this.month)
