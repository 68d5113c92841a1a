SELECT id, check_name,
       array_to_string([upper(word[1]) || lower(word[2:]) FOR word IN regexp_split_to_array(check_name, '[_ ]')], ' ')
           AS check_title,
       table_name, CASE check_result WHEN true THEN 'Pass' WHEN false THEN 'Fail' END AS result_label,
       if(abs(accuracy_percentage % 0.1) = 0.05, 2 * round(accuracy_percentage * 0.5, 1), round(accuracy_percentage, 1))
           ::DECIMAL(5, 1) AS accuracy,
       total_records, check_timestamp,
       row_number() OVER (ORDER BY check_timestamp DESC, id DESC) AS recency_rank
FROM data_quality_checks
WHERE check_timestamp >= TIMESTAMPTZ '2025-06-23 00:00:00+00'
