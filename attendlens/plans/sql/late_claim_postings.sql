-- uses: stage_billing
-- Lines and billed amounts by service month against posting month.
SELECT date_trunc('month', service_at) AS service_month, date_trunc('month', posted_at) AS posting_month,
    count(*) AS line_count, sum(billed_amount) AS billed_total,
    count(*) FILTER (WHERE is_cross_month_posting) AS cross_month_lines
FROM stage_billing GROUP BY ALL
