"""Statistical models of bar data. Spark computes the aggregates, and the driver fits the models from those alone."""
