-- Every spot id with the default model list in request order.
WITH ids(model_id, request_pos) AS (
    VALUES (3, 0), (37, 1), (907, 2), (64, 3), (21, 4), (43, 5), (46, 6), (598, 7), (84, 8), (38, 9)
), s AS (SELECT DISTINCT regexp_extract(regexp_replace(spot_url, '/+$', ''), '[^/]*$') AS spot_id FROM spots)
SELECT spot_id, model_id::INTEGER AS model_id, request_pos::INTEGER AS request_pos,
       'https://api.swellgrid.example/forecast?id_model=' || model_id::VARCHAR || '&id_spot=' || spot_id AS request_url
FROM s CROSS JOIN ids
