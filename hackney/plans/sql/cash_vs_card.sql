SELECT p.payment_type, count(*) AS total_trips, CAST(round(sum(f.total_amount), 2) AS DECIMAL(38,2)) AS total_revenue, CAST(CAST(sign(sum(tip_ratio_e20)) * ((2 * abs(sum(tip_ratio_e20)) + count(tip_ratio_e20) * CAST('10000000000000000' AS HUGEINT)) // (2 * nullif(count(tip_ratio_e20), 0) * CAST('10000000000000000' AS HUGEINT))) AS DECIMAL(38,0)) * CAST(0.01 AS DECIMAL(3,2)) AS DECIMAL(38,2)) AS avg_tip_pct
FROM fact_x f
JOIN dim_payment_type p ON f.payment_type_key = p.payment_type_key
WHERE p.payment_type IN ('cash', 'card')
GROUP BY p.payment_type
ORDER BY total_trips DESC, p.payment_type
