SELECT customer_name, recent_spend FROM top_spenders_with_region
