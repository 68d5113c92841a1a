SELECT count(*) AS total_checks, count(*) FILTER (passed) AS passed_checks,
       count(*) FILTER (NOT passed) AS failed_checks, overall_score, gate_passed
FROM {{quality_scorecard}}
GROUP BY ALL
