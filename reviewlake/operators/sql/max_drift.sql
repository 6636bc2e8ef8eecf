SELECT h.histogram, CAST(coalesce(max(abs(d.delta)), 0) AS BIGINT) AS max_abs_delta
FROM (SELECT DISTINCT histogram FROM drift_baseline) h LEFT JOIN distribution_drift d USING (histogram)
GROUP BY h.histogram
