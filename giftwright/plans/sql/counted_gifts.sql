-- The gift rows behind the models, unless an enclosing statement sets others.
SELECT * FROM stg_gifts
