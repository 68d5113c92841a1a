-- The percent return above which each label applies.
SELECT *
FROM (VALUES (20, 'Strong Performer'), (5, 'Good Performer'), (-5, 'Neutral'), (-20, 'Underperformer'))
    AS bands(above, band)
