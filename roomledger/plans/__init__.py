"""Jobs over the stored tables: each takes the folder of tables and returns a DataFrame."""
