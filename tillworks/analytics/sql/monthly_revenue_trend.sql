-- uses: sales_by_month
WITH months AS (
    SELECT category, sale_month_start AS month, sum(net_revenue_ghs) AS net
    FROM sales_by_month
    WHERE sale_date IS NOT NULL
    GROUP BY ALL
)
SELECT
    this.category, this.month AS sale_month_start, this.net AS net_revenue_ghs,
    sum(this.net) OVER (PARTITION BY this.category, year(this.month) ORDER BY this.month) AS year_to_date_ghs,
    this.net::DOUBLE / last_month.net - 1 AS month_growth,
    this.net::DOUBLE / last_year.net - 1 AS year_growth
FROM months AS this
LEFT JOIN months AS last_month
    ON last_month.category IS NOT DISTINCT FROM this.category AND last_month.month = this.month - INTERVAL 1 MONTH
LEFT JOIN months AS last_year
    ON last_year.category IS NOT DISTINCT FROM this.category AND last_year.month = this.month - INTERVAL 1 YEAR
