-- Claims and mean payment per admission month.
SELECT year(admit_date) AS year, month(admit_date) AS month, monthname(admit_date) AS month_name,
    count(*) AS total_claims, round(avg(round(avg_payment * 100))) / 100 AS avg_payment
FROM claims
WHERE admit_date IS NOT NULL
GROUP BY ALL
ORDER BY ALL
