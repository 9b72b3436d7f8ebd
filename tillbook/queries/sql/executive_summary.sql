SELECT (SELECT coalesce(sum(total_amount), 0)::DOUBLE FROM silver_orders) AS total_revenue,
       (SELECT coalesce(sum(total_orders), 0)::BIGINT FROM monthly_trends) AS total_orders,
       (SELECT count(*) FROM repeat_customers) AS repeat_customers,
       (SELECT count(*) FROM regional_revenue) AS regions_covered
