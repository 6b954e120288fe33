-- The three user distributions as one long table.
SELECT * FROM long
