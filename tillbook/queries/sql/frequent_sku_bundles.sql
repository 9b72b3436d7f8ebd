WITH RECURSIVE baskets AS (
    SELECT count(DISTINCT order_id) AS n FROM basket_items
), occurrences AS (
    SELECT order_id, [sku_id] AS skus, count(*) OVER (PARTITION BY sku_id) AS order_count
    FROM basket_items
    UNION ALL
    SELECT order_id, list_append(skus, sku_id), count(*) OVER (PARTITION BY skus, sku_id)
    FROM occurrences JOIN basket_items USING (order_id)
    WHERE sku_id > skus[-1] AND order_count >= (SELECT greatest(10, n / 1000) FROM baskets)
)
SELECT DISTINCT skus, len(skus)::INT AS bundle_size, order_count,
       order_count / (SELECT n FROM baskets) AS support
FROM occurrences
WHERE len(skus) > 1 AND order_count >= (SELECT greatest(10, n / 1000) FROM baskets)
