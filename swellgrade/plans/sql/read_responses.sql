-- Each landed response once (copies are identical rows).
SELECT DISTINCT response_id, spot_id, model_id, request_pos, fetched_at, landed_at, http_status, body
FROM responses
