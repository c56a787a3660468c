-- Each spot's newest fetch, all its responses once.
WITH r AS (SELECT DISTINCT * FROM responses),
     m AS (SELECT spot_id, max(fetched_at) AS fetched_at FROM r GROUP BY spot_id)
SELECT r.response_id, r.spot_id, r.model_id, r.request_pos, r.fetched_at, r.landed_at, r.http_status, r.body
FROM r JOIN m ON r.spot_id = m.spot_id AND r.fetched_at = m.fetched_at
