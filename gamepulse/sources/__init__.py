"""Reading and writing tables: raw tables, landing files, stored tables."""
