-- Each response once, with its body as JSON and the reason why it is unusable, if any.
WITH parsed AS (
    SELECT DISTINCT *, if(json_valid(body) AND regexp_matches(body, '^\s*\{'), body, NULL)::JSON AS doc
    FROM api_responses
), needs AS (
    SELECT *,
           CASE endpoint WHEN 'last_trade' THEN json_type(doc, '$.results.T')
                         WHEN 'daily_ohlc' THEN json_type(doc, '$.symbol') ELSE 'VARCHAR' END AS symbol_type,
           CASE endpoint
               WHEN 'last_trade' THEN json_extract_string(doc, ['$.results.p', '$.results.s', '$.results.t'])
               WHEN 'daily_ohlc' THEN json_extract_string(doc, ['open', 'high', 'low', 'close', 'volume'])
               WHEN 'daily_bars' THEN flatten([
                   json_extract_string(bar, ['t', 'o', 'h', 'l', 'c', 'v'])
                   FOR bar IN if(json_type(doc, '$.results') = 'ARRAY', json_extract(doc, '$.results[*]'), ['0'])
               ])
               ELSE []
           END AS numbers
    FROM parsed
)
SELECT needs.*,
       CASE WHEN coalesce(body, '') = '' THEN 'no_body'
            WHEN doc IS NULL THEN 'bad_json'
            WHEN (doc ->> 'status') = 'ERROR' THEN 'api_error'
            WHEN endpoint IN ('last_trade', 'daily_bars', 'company')
                 AND coalesce(doc ->> 'results', '') IN ('', '{}', '[]') THEN 'no_results'
            WHEN symbol_type IS DISTINCT FROM 'VARCHAR'
                 OR len([n FOR n IN numbers IF regexp_full_match(n, number_pattern)]) < len(numbers)
                 THEN 'bad_field'
       END AS reason
FROM needs, {{json_numbers}}
