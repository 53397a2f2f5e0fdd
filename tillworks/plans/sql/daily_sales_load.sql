-- uses: loadable_rows
WITH effects AS (
    SELECT *,
        row_number() OVER sale = 1 AS is_new,
        coalesce(net_revenue_ghs, 0) - coalesce(lag(net_revenue_ghs) OVER sale, 0) AS net_change
    FROM loadable_rows
    WINDOW sale AS (PARTITION BY transaction_id ORDER BY batch_date NULLS FIRST)
), delivered AS (
    SELECT
        batch_date, sum(copies)::BIGINT AS raw_rows, sum(copies - 1)::BIGINT AS repeated_rows,
        count(reason) AS rejected_rows
    FROM screened_loads
    WHERE batch_date IS NOT NULL
    GROUP BY batch_date
), loaded AS (
    SELECT
        delivered.*,
        count(*) FILTER (is_new) AS inserted_rows, count(*) FILTER (NOT is_new) AS updated_rows,
        coalesce(sum(net_revenue_ghs), 0) AS net_revenue_ghs, coalesce(sum(gross_profit_ghs), 0) AS gross_profit_ghs
    FROM delivered
    LEFT JOIN effects USING (batch_date)
    GROUP BY ALL
)
SELECT *, (
    SELECT coalesce(sum(net_change), 0) FROM effects
    WHERE effects.batch_date IS NULL OR effects.batch_date <= loaded.batch_date
) AS stored_net_revenue_ghs
FROM loaded
