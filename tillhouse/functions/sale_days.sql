-- The demand multiplier of each yearly sale day.
SELECT month_day, factor::DOUBLE AS factor
FROM (VALUES
    ('01-01', 2.0), ('02-14', 1.8), ('03-08', 1.5), ('05-01', 1.4), ('07-15', 1.9),
    ('08-15', 1.6), ('10-02', 1.5), ('11-11', 2.5), ('11-29', 2.2), ('12-25', 1.7)
) AS days(month_day, factor)
