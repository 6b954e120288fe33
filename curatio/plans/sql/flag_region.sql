-- Each model nationality flagged African or non_African by country code.
SELECT * FROM flagged
