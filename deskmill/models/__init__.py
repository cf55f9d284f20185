"""Training, tuning and inference for Spark ML classification, regression, clustering and recommendation models."""
