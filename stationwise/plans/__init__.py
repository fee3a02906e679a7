"""Plans: reports, the load job, and ready-to-run jobs over a table folder."""
