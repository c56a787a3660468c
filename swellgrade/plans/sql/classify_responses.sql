-- Outcome of every landed response.
WITH r AS (SELECT DISTINCT * FROM responses),
c AS (
    SELECT response_id, spot_id, model_id, fetched_at,
           CASE WHEN http_status IS NOT NULL AND http_status <> 200 THEN 'http_error'
                WHEN http_status IS NULL OR body IS NULL OR NOT json_valid(body) THEN 'error'
                WHEN json_type(body) <> 'OBJECT' OR NOT json_exists(body, '$.fcst') THEN 'no_data'
                ELSE 'accepted' END AS outcome
    FROM r
)
SELECT response_id, spot_id, model_id, fetched_at, outcome, outcome = 'accepted' AS accepted FROM c
