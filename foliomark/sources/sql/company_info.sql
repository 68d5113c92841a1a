WITH profiles AS (
    SELECT response_id, fetched_at, json_extract(doc, 'results') AS r
    FROM {{screened_responses}}
    WHERE endpoint = 'company' AND reason IS NULL AND json_type(r) = 'OBJECT'
)
SELECT response_id, fetched_at, r ->> 'ticker' AS symbol, r ->> 'name' AS name, r ->> 'market' AS market,
       r ->> 'locale' AS locale, r ->> 'primary_exchange' AS primary_exchange, r ->> 'type' AS type,
       r ->> 'currency_name' AS currency_name, r ->> 'description' AS description,
       r ->> 'homepage_url' AS homepage_url,
       trunc(try_cast(r ->> 'total_employees' AS DECIMAL(38, 12)))::BIGINT AS total_employees,
       try_cast(r ->> 'market_cap' AS DOUBLE) AS market_cap,
       trunc(try_cast(r ->> 'share_class_shares_outstanding' AS DECIMAL(38, 12)))::BIGINT
           AS share_class_shares_outstanding,
       trunc(try_cast(r ->> 'weighted_shares_outstanding' AS DECIMAL(38, 12)))::BIGINT
           AS weighted_shares_outstanding
FROM profiles
