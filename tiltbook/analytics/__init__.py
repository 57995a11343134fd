"""Cross-portfolio and time-series analytics, including machine learning models."""
