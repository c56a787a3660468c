-- Seven ranges per profile, completed from the app preset, with limit flags
-- and the count of rows naming no known variable.
WITH v(variable, plo, phi, minl, maxl) AS (
    VALUES ('wave_height_m', 0.0, 1.6, 0.0, 10.0),
           ('wave_period_s', 0.0, 12.0, 0.0, 30.0),
           ('wind_speed_kmh', 0.0, 20.0, 0.0, 100.0),
           ('wind_gust_kmh', 0.0, 25.0, 0.0, 100.0),
           ('precipitation_mm', 0.0, 2.0, 0.0, 50.0),
           ('temperature_c', 12.0, 35.0, -10.0, 50.0),
           ('cloud_cover_pct', 0.0, 100.0, 0.0, 100.0)
), d AS (SELECT DISTINCT profile_id, variable, lo, hi FROM profiles),
ids AS (SELECT DISTINCT profile_id FROM profiles),
unk AS (
    SELECT profile_id, count(*) AS n FROM d
    WHERE variable NOT IN (SELECT variable FROM v) GROUP BY profile_id
),
g AS (
    SELECT profile_id, variable, max(lo) AS lo, max(hi) AS hi FROM d
    WHERE variable IN (SELECT variable FROM v) GROUP BY profile_id, variable
),
j AS (
    SELECT ids.profile_id, v.variable,
           coalesce(g.lo, v.plo::DOUBLE) AS lo, coalesce(g.hi, v.phi::DOUBLE) AS hi,
           (g.lo IS NULL OR g.hi IS NULL) AS filled,
           v.minl::DOUBLE AS minl, v.maxl::DOUBLE AS maxl,
           coalesce(unk.n, 0)::INTEGER AS unknown_rows
    FROM ids CROSS JOIN v
    LEFT JOIN g ON g.profile_id = ids.profile_id AND g.variable = v.variable
    LEFT JOIN unk ON unk.profile_id = ids.profile_id
)
SELECT profile_id, variable, lo, hi, filled,
       (lo < minl OR lo > maxl OR hi < minl OR hi > maxl) AS out_of_limits,
       unknown_rows
FROM j
