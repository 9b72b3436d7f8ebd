SELECT region, count(*) AS customers, 100 * count(*) / sum(count(*)) OVER () AS share_pct
FROM top_spenders_with_region
WHERE region IS NOT NULL
GROUP BY region
