"""Column expressions shared by all jobs. Arguments are column names or SQL expressions."""
