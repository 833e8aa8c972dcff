SELECT *
FROM bonus
WHERE (strftime(try_cast(bonus_date AS TIMESTAMP), '%Y-%m-%d %H:%M:%S') = bonus_date
       AND length(bonus_date) = 19 AND bonus_date >= '0001' AND bonus_date < '2017') IS NOT TRUE
