SELECT * FROM resent
