"""Data cleaning, feature engineering and classification for wide tables on Spark."""
