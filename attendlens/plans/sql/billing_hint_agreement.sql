-- uses: confirmed_reviews
-- Agreement of the billing hint with reviewer decisions.
SELECT *, CASE WHEN (reviewed) = 0 THEN NULL ELSE CAST((20000 * (agree) + (reviewed)) // (2 * (reviewed)) AS DOUBLE) / 100 END AS agree_pct
FROM (
    SELECT billing_hint, count(*) AS reviewed,
        count(*) FILTER (WHERE (billing_hint = 'likely_attended' AND confirmed_status = 'attended')
            OR (billing_hint = 'likely_no_show' AND confirmed_status = 'no_show')
            OR (billing_hint = 'likely_late_cancel' AND confirmed_status = 'cancelled_patient')) AS agree
    FROM confirmed_reviews
    GROUP BY billing_hint
) AS h
