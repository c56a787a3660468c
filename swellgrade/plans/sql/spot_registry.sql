-- One row per spot id: sorted distinct URLs, lowest non-empty override,
-- lowest zone (Europe/Lisbon if none), digits-only flag.
WITH s AS (SELECT *, regexp_extract(regexp_replace(spot_url, '/+$', ''), '[^/]*$') AS spot_id FROM spots)
SELECT spot_id,
       list_sort(list_distinct(list(spot_url))) AS urls,
       min(name_override) FILTER (WHERE length(name_override) > 0) AS name_override,
       coalesce(min(time_zone), 'Europe/Lisbon') AS time_zone,
       regexp_full_match(spot_id, '[0-9]+') AS numeric_id
FROM s
GROUP BY spot_id
