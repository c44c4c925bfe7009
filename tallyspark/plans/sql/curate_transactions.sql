SELECT * FROM curated
