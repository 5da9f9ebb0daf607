SELECT region, ${month} AS month, ${inflow} AS total_inflow, ${outflow} AS total_outflow
FROM ${owned_transactions}
GROUP BY 1, 2
