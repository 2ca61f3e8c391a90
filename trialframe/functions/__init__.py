"""Column expressions shared by the jobs: JSON access, dates, text, imaging."""
