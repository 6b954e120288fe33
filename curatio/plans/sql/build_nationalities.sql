-- One nationality per lower-cased, right-trimmed demonym from the country list.
SELECT * FROM nationalities
