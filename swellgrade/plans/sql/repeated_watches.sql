-- Watches repeated for the same profile and spot within 60 seconds, with
-- the first watch of their chain and the gap to the previous one.
WITH w AS (
    SELECT watch_id, profile_id, requested_at, regexp_extract(regexp_replace(spot_url, '/+$', ''), '[^/]*$') AS spot_id FROM watches
), o AS (
    SELECT *, (epoch_us(requested_at) - lag(epoch_us(requested_at)) OVER (
               PARTITION BY profile_id, spot_id ORDER BY requested_at, watch_id)) / 1e6 AS gap_seconds
    FROM w
), c AS (
    SELECT *, coalesce(gap_seconds > 60, true) AS new_chain FROM o
), ch AS (
    SELECT *, sum(new_chain::INTEGER) OVER (
               PARTITION BY profile_id, spot_id ORDER BY requested_at, watch_id ROWS UNBOUNDED PRECEDING) AS chain
    FROM c
), f AS (
    SELECT *, first_value(watch_id) OVER (
               PARTITION BY profile_id, spot_id, chain ORDER BY requested_at, watch_id) AS first_watch_id
    FROM ch
)
SELECT watch_id, first_watch_id, gap_seconds::DOUBLE AS gap_seconds FROM f WHERE NOT new_chain
