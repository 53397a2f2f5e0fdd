-- uses: revenue_by_dimension
SELECT dimension_name, label, net_revenue_ghs FROM revenue_by_dimension WHERE revenue_rank = 1
