"""Customer and daily spend models, trained and scored on Spark."""
