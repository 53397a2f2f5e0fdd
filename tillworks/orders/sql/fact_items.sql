SELECT
    item_id, order_id, line.product_id, category, quantity,
    quantity * try_cast(line.unit_price AS DECIMAL(24, 2)) AS gross_revenue,
    round(gross_revenue * try_cast(discount_pct AS DECIMAL(8, 2)) * 0.01, 2) AS discount_amount,
    gross_revenue - discount_amount AS net_revenue,
    net_revenue - quantity * try_cast(cost_price AS DECIMAL(24, 2)) AS gross_profit
FROM order_items AS line
LEFT JOIN products USING (product_id)
