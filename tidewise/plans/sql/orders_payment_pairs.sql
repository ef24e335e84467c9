SELECT o.order_id, {'left': o.name, 'right': p.name} AS pair
FROM order_stream o LEFT JOIN payment_stream p ON o.order_id = p.order_id
