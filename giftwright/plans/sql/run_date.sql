-- The as-of date, unless an enclosing statement sets another.
SELECT DATE '2025-12-31' AS as_of
