WITH groups AS (
    SELECT depth, [coalesce(level, 'Unknown') FOR level IN [asset_class, sector, industry]][1:depth] AS path,
           count(*) AS position_count, sum(market_value) AS total_value, sum(cost_basis) AS total_cost
    FROM {{fresh_positions}}, range(4) AS depths(depth)
    GROUP BY ALL
)
SELECT depth::INT AS depth, coalesce(path[1], 'All') AS asset_class, coalesce(path[2], 'All') AS sector,
       coalesce(path[3], 'All') AS industry, position_count, total_value, total_cost,
       if(depth > 0, 100 * total_value / nullif(sum(total_value) OVER siblings, 0), NULL) AS parent_percentage
FROM groups
WINDOW siblings AS (PARTITION BY depth, path[1:depth - 1])
