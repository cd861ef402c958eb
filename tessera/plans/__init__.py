"""Jobs over the landing tables; each public job takes (spark, data_dir) and returns a DataFrame."""
