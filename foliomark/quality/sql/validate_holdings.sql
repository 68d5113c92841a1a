SELECT account_id, count(*) AS record_count, count(*) FILTER (shares < 0 OR avg_cost <= 0) AS bad_records,
       bad_records = 0 AS is_valid, if(is_valid, 'valid', 'bad_values') AS verdict
FROM holdings_feed
GROUP BY account_id
