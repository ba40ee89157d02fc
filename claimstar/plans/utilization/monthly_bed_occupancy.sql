-- Bed nights, peak census and occupancy per hospital and month.
WITH last_claims AS (
    SELECT * FROM claims
    WHERE claim_id IS NOT NULL
    QUALIFY feed_pos = max(feed_pos) OVER (PARTITION BY claim_id)
), last_hospitals AS (
    SELECT * FROM hospitals
    WHERE provider_id IS NOT NULL
    QUALIFY feed_pos = max(feed_pos) OVER (PARTITION BY provider_id)
), nights AS (
    SELECT provider_id, admit_date + unnest(range(discharge_date - admit_date))::INTEGER AS night
    FROM last_claims
    WHERE provider_id IS NOT NULL
)
SELECT provider_id, date_trunc('month', night)::DATE AS stay_month,
    sum(beds)::BIGINT AS bed_nights, max(beds) AS peak_census,
    sum(beds) / any_value(if(bed_count > 0, bed_count, NULL) * day(last_day(night))) AS occupancy
FROM (SELECT *, count(*) AS beds FROM nights GROUP BY ALL)
LEFT JOIN last_hospitals USING (provider_id)
GROUP BY ALL
