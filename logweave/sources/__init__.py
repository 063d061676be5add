"""Reading and writing topic logs, event feeds, document indexes and read positions."""
