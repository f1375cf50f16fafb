"""Read-only reports and audits. Each takes a database and returns a DataFrame."""
