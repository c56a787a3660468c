-- Per model and UTC day of the fetch: requests by outcome, accepted share
-- and responses landed more than an hour after their fetch.
WITH r AS (SELECT DISTINCT * FROM responses),
c AS (
    SELECT model_id, response_id, fetched_at, landed_at,
           DATE '1970-01-01' + CAST(floor(epoch_us(fetched_at) / 86400000000) AS INTEGER) AS fetch_date,
           CASE WHEN http_status IS NOT NULL AND http_status <> 200 THEN 'http_error'
                WHEN http_status IS NULL OR body IS NULL OR NOT json_valid(body) THEN 'error'
                WHEN json_type(body) <> 'OBJECT' OR NOT json_exists(body, '$.fcst') THEN 'no_data'
                ELSE 'accepted' END AS outcome
    FROM r
)
SELECT model_id, fetch_date,
       count(*) AS requests,
       count(*) FILTER (WHERE outcome = 'accepted') AS accepted,
       count(*) FILTER (WHERE outcome = 'http_error') AS http_error,
       count(*) FILTER (WHERE outcome = 'error') AS error,
       count(*) FILTER (WHERE outcome = 'no_data') AS no_data,
       (count(*) FILTER (WHERE outcome = 'accepted'))::DOUBLE / count(*) AS accepted_share,
       count(*) FILTER (WHERE epoch_us(landed_at) > epoch_us(fetched_at) + 3600000000) AS late
FROM c
GROUP BY model_id, fetch_date
