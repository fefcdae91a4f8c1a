-- uses: fact_appointments
-- Points of the no-show rate's change from 2023 to 2024 per factor, from the mixed rates of all sets of factors.
WITH visit AS (
    SELECT lower(trim(location, ' ')) AS clinic, specialty, appointment_type, age_band, hour_of_day, is_true_no_show,
        year(scheduled_for) = 2023 AS is_before, year(scheduled_for) = 2024 AS is_after
    FROM fact_appointments WHERE is_intended_visit AND year(scheduled_for) IN (2023, 2024)
),
overall AS (
    SELECT avg(is_true_no_show::INT) FILTER (WHERE is_before) AS rate_before,
        avg(is_true_no_show::INT) FILTER (WHERE is_after) AS rate_after, count(*) FILTER (WHERE is_after) AS n_after
    FROM visit
),
combination AS (
    SELECT 31 - GROUPING(clinic, specialty, appointment_type, age_band, hour_of_day) AS factors,
        avg(is_true_no_show::INT) FILTER (WHERE is_before) AS rate, count(*) FILTER (WHERE is_after) AS n
    FROM visit GROUP BY CUBE (clinic, specialty, appointment_type, age_band, hour_of_day)
),
mixed AS (
    SELECT factors, 100 * sum(n * coalesce(rate, rate_before)) / any_value(n_after) AS rate
    FROM combination, overall GROUP BY factors
),
factor AS (
    SELECT * FROM (VALUES ('clinic', 16), ('specialty', 8), ('appointment_type', 4), ('age_band', 2), ('hour_of_day', 1)) f(factor, bit)
)
SELECT factor, sum((joined.rate - mixed.rate) * factorial(bit_count(mixed.factors)::INT) * factorial(4 - bit_count(mixed.factors)::INT) / 120) AS points
FROM factor JOIN mixed ON mixed.factors & bit = 0 JOIN mixed joined ON joined.factors = mixed.factors | bit
GROUP BY factor
UNION ALL
SELECT 'behaviour', 100 * rate_after - rate FROM mixed, overall WHERE factors = 31
