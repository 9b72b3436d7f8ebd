SELECT sku_id, min(avg_item_price) AS lowest_price, max(avg_item_price) AS highest_price
FROM line_features
GROUP BY sku_id
