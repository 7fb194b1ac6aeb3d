"""Sequential Python reference models of the jobs. Each takes the tables as lists of dicts and yields row tuples."""
