-- Sparse playlist x kept category counts per dimension.
SELECT * FROM cells
