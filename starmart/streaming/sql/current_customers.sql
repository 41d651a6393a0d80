-- The customer dimension after the feed, but for its keys: those of new members depend on arrival order.
SELECT customer_id, tipo_cliente, country, region, CASE WHEN from_feed THEN source_pos END AS last_feed_pos
FROM ${all_dated_lines}
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY line_no DESC) = 1
