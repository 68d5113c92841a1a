-- The percent of the portfolio above which each label applies.
SELECT * FROM (VALUES (20, 'High Concentration'), (10, 'Medium Concentration')) AS bands(above, band)
