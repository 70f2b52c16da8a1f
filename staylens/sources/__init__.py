"""Reading raw tables and storing derived ones."""
