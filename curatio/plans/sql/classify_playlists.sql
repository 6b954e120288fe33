-- Each model playlist labelled Algorithmic (platform-owned) or User.
SELECT * FROM classified
