SELECT sku_id, count(*) AS orders_count, sum(sku_count)::DOUBLE AS total_units_sold,
       sum(total_amount)::DOUBLE AS total_revenue,
       total_revenue / total_units_sold AS avg_revenue_per_unit
FROM silver_orders
GROUP BY sku_id
