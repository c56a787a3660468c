-- Response ids landed more than once, and whether all copies are equal.
WITH c AS (
    SELECT response_id, count(*) AS copies FROM responses GROUP BY response_id HAVING count(*) > 1
), d AS (
    SELECT response_id, count(*) AS n_variants FROM (SELECT DISTINCT * FROM responses) GROUP BY response_id
)
SELECT c.response_id, c.copies::INTEGER AS copies, d.n_variants = 1 AS identical
FROM c JOIN d USING (response_id)
