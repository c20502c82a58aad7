"""Jobs: complete analyses from a folder of raw tables to a result table."""
