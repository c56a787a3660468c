-- Per fetch: requests by outcome and the first accepted model.
WITH r AS (SELECT DISTINCT * FROM responses),
c AS (
    SELECT spot_id, fetched_at, response_id, model_id, request_pos,
           CASE WHEN http_status IS NOT NULL AND http_status <> 200 THEN 'http_error'
                WHEN http_status IS NULL OR body IS NULL OR NOT json_valid(body) THEN 'error'
                WHEN json_type(body) <> 'OBJECT' OR NOT json_exists(body, '$.fcst') THEN 'no_data'
                ELSE 'accepted' END AS outcome
    FROM r
)
SELECT spot_id, fetched_at,
       count(*)::INTEGER AS requested,
       count(*) FILTER (WHERE outcome = 'accepted')::INTEGER AS accepted,
       count(*) FILTER (WHERE outcome = 'http_error')::INTEGER AS http_error,
       count(*) FILTER (WHERE outcome = 'error')::INTEGER AS error,
       count(*) FILTER (WHERE outcome = 'no_data')::INTEGER AS no_data,
       count(*) FILTER (WHERE outcome = 'accepted') = 0 AS empty_fetch,
       arg_min(model_id, (request_pos, response_id)) FILTER (WHERE outcome = 'accepted') AS first_accepted_model
FROM c
GROUP BY spot_id, fetched_at
