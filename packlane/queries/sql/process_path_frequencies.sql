SELECT event_sequence, count(*) AS order_count, count(*) / sum(count(*)) OVER () AS share,
    rank() OVER (ORDER BY count(*) DESC) AS path_rank
FROM vw_event_sequence WHERE order_id IS NOT NULL GROUP BY event_sequence
