SELECT country, row_number() OVER ranked AS position,
       net_revenue, gross_revenue, returned_revenue, guest_revenue,
       net_revenue / nullif(round(sum(net_revenue) OVER (), 4), 0) AS share,
       round(sum(net_revenue) OVER ranked, 4) / nullif(round(sum(net_revenue) OVER (), 4), 0)
           AS cumulative_share
FROM (
    SELECT country,
           round(sum(amount), 4) AS net_revenue,
           round(coalesce(sum(amount) FILTER (quantity > 0), 0), 4) AS gross_revenue,
           round(coalesce(sum(amount) FILTER (quantity < 0), 0), 4) AS returned_revenue,
           round(coalesce(sum(amount) FILTER (coalesce(customer_id, '') = ''), 0), 4)
               AS guest_revenue
    FROM sale_lines
    WHERE country <> '' AND amount IS NOT NULL
    GROUP BY country
)
WINDOW ranked AS (ORDER BY net_revenue DESC, country)
