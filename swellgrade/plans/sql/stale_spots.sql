-- Registry spots whose newest accepted fetch at 2026-04-12 12:00 UTC is
-- more than 24 hours old, or missing.
WITH r AS (SELECT DISTINCT * FROM responses),
acc AS (
    SELECT spot_id, max(fetched_at) AS last_accepted FROM r
    WHERE (CASE WHEN http_status IS NOT NULL AND http_status <> 200 THEN 'http_error'
                WHEN http_status IS NULL OR body IS NULL OR NOT json_valid(body) THEN 'error'
                WHEN json_type(body) <> 'OBJECT' OR NOT json_exists(body, '$.fcst') THEN 'no_data'
                ELSE 'accepted' END) = 'accepted'
      AND epoch_us(fetched_at) <= epoch_us(TIMESTAMPTZ '2026-04-12 12:00:00+00')
    GROUP BY spot_id
),
s AS (SELECT DISTINCT regexp_extract(regexp_replace(spot_url, '/+$', ''), '[^/]*$') AS spot_id FROM spots),
j AS (
    SELECT s.spot_id, acc.last_accepted,
           (epoch_us(TIMESTAMPTZ '2026-04-12 12:00:00+00') - epoch_us(acc.last_accepted)) / 3600000000.0 AS age_hours
    FROM s LEFT JOIN acc USING (spot_id)
)
SELECT spot_id, last_accepted, age_hours::DOUBLE AS age_hours,
       (last_accepted IS NULL OR age_hours > 24) AS stale
FROM j
