WITH entries AS (
    SELECT kpi, if(kpi = 'monthly_trends', 0, coalesce(amount, order_count)) AS measure,
           '- ' || coalesce(label, 'Unknown') || ': '
               || concat_ws(', ', order_count || ' orders', format('₹{:,.0f}', amount)) AS line
    FROM kpi_rows
), sections AS (
    SELECT map(list(kpi), list(lines)) AS body
    FROM (SELECT kpi, list(line ORDER BY measure DESC, line) AS lines FROM entries GROUP BY kpi)
), report AS (
    SELECT repeat('=', 60) AS frame, repeat('-', 30) AS rule, flatten([
        [frame, 'BUSINESS REPORT', frame, 'Date: 2026-01-05 00:00:00'],
        ['', 'EXECUTIVE SUMMARY', rule, format('Total Revenue: ₹{:,.0f}', total_revenue),
         'Total Orders: ' || total_orders, 'Repeat Customers: ' || repeat_customers,
         'Regions: ' || regions_covered],
        ['', 'REPEAT CUSTOMERS', rule], coalesce(body['repeat_customers'], ['No repeat customers']),
        ['', 'MONTHLY TRENDS', rule], body['monthly_trends'],
        ['', 'REGIONAL PERFORMANCE', rule], body['regional_revenue'],
        ['', 'TOP CUSTOMERS (30 DAYS)', rule],
        coalesce(body['top_customers_30d'], ['No recent customer activity']),
        ['', frame, 'End of Report', frame]
    ]) AS lines
    FROM executive_summary POSITIONAL JOIN sections
)
SELECT generate_subscripts(lines, 1) AS line_no, unnest(lines) AS line FROM report
