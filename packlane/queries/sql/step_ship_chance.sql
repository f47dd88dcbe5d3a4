-- Follows the walk move by move, until next to none of it is left under way.
WITH RECURSIVE steps AS (
    SELECT event_type AS origin, lead(event_type, 1, 'STOP') OVER flow AS target
    FROM events_clean WHERE order_id IS NOT NULL
    WINDOW flow AS (PARTITION BY order_id ORDER BY event_time, event_id)
    QUALIFY NOT bool_or(event_type = 'ship') OVER flow
), shares AS MATERIALIZED (
    SELECT origin, target, (sum(count(*)) OVER (PARTITION BY origin))::BIGINT AS visits,
        count(*) / visits AS share
    FROM steps GROUP BY origin, target
), walk AS (
    SELECT DISTINCT origin AS event_type, visits, origin AS here, 1::DOUBLE AS chance FROM shares
    UNION ALL
    SELECT event_type, walk.visits, target, sum(chance * share)
    FROM walk JOIN shares ON here = origin WHERE chance > 1e-18
    GROUP BY event_type, walk.visits, target
)
SELECT event_type, visits,
    coalesce(sum(chance) FILTER (here = 'ship'), 0) AS ship_chance,
    sum(chance) FILTER (here NOT IN ('ship', 'STOP')) AS expected_moves
FROM walk GROUP BY ALL
