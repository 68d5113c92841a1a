SELECT sector, sum(market_value) AS total_value, count(*) AS holdings_count,
       avg(return_percentage) AS avg_return,
       coalesce(100 * total_value / nullif(sum(total_value) OVER (), 0), 0) AS sector_percentage,
       (row_number() OVER (ORDER BY total_value DESC, sector))::INT AS value_rank
FROM {{fresh_positions}}
WHERE sector IS NOT NULL
GROUP BY sector
