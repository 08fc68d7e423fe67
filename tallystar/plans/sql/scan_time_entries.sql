SELECT * FROM delivered_entries
