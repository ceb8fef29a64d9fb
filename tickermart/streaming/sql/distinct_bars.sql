-- The bars that pass, without the id of the row that happened to bring each one first.
SELECT DISTINCT date, open, high, low, close, volume, name FROM (SELECT $nan_as_null FROM bar_batches)
