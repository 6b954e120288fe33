-- Model genres on the regional allow-list.
SELECT * FROM allowed
