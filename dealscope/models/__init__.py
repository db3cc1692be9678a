"""Model inputs, training, persistence and scoring with Spark ML."""
