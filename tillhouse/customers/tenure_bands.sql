-- The life-cycle segments: their ranges of days since signup, and their order weights.
SELECT segment, first_day, last_day, weight::DOUBLE AS weight
FROM (VALUES
    ('New', 0, 30, 0.15), ('Active', 31, 180, 0.08), ('Loyal', 181, 365, 0.12),
    ('At Risk', 366, 730, 0.03), ('Dormant', 731, 9999, 0.01)
) AS bands(segment, first_day, last_day, weight)
