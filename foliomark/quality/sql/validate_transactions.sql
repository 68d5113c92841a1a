SELECT batch_id, count(*) AS record_count,
       record_count - count(*) FILTER (action IN ('BUY', 'SELL', 'DIVIDEND', 'SPLIT')) AS bad_records,
       bad_records = 0 AS is_valid, if(is_valid, 'valid', 'bad_values') AS verdict
FROM transactions_feed
WHERE transaction_date BETWEEN DATE '2025-05-31' AND DATE '2025-06-30'
GROUP BY batch_id
