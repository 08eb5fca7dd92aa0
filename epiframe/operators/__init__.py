"""DataFrame-to-DataFrame operators shared by the queries and jobs."""
