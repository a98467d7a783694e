"""Jobs: each takes raw tables (or a root folder) and returns a lazy DataFrame."""
