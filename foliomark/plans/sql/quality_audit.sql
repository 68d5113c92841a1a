SELECT table_name AS data_asset_name, table_name || '_suite' AS expectation_suite_name,
       '20250630-200000-raw-data-validation' AS run_id, bool_and(success) AS success,
       count(*)::INT AS evaluated_expectations, (count(*) FILTER (success))::INT AS successful_expectations,
       (100 * successful_expectations / evaluated_expectations)::DECIMAL(5, 2) AS success_percent,
       coalesce(string_agg(label, ',' ORDER BY label) FILTER (NOT success), '') AS failed_rules,
       TIMESTAMPTZ '2025-06-30 20:00:00+00' AS audit_timestamp
FROM (SELECT *, rule || ':' || column_name AS label FROM {{raw_data_checkpoint}})
GROUP BY table_name
