"""Customer and revenue models, trained and applied on Spark."""
