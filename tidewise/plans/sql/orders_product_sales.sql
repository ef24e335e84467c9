WITH o AS (SELECT * FROM order_stream QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY line_no DESC) = 1)
SELECT CAST(timezone('UTC', dt + INTERVAL 8 HOUR) AS DATE) AS day, name AS product, count(*) AS orders,
       coalesce(sum(order_num), 0)::BIGINT AS quantity
FROM o GROUP BY 1, 2
