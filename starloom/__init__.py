"""A retail sales warehouse on Spark that loads flat CSV files into a versioned star schema and reports on it."""
