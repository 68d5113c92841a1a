WITH bars AS (
    SELECT response_id, request_symbol, unnest(range(1, len(numbers) // 6 + 1)) AS bar_no,
           unnest([numbers[start + 1:start + 6] FOR start IN range(0, len(numbers), 6)]) AS fields
    FROM {{screened_responses}}
    WHERE endpoint = 'daily_bars' AND reason IS NULL
)
SELECT response_id, bar_no::INT AS bar_no, request_symbol AS symbol,
       make_timestamptz((fields[1]::DECIMAL(30, 3) * 1000)::BIGINT) AS price_timestamp,
       fields[5]::DECIMAL(19, 4) AS price, fields[2]::DECIMAL(19, 4) AS open_price,
       fields[3]::DECIMAL(19, 4) AS high_price, fields[4]::DECIMAL(19, 4) AS low_price, price AS close_price,
       trunc(fields[6]::DECIMAL(38, 12))::BIGINT AS volume, 'polygon' AS source
FROM bars
