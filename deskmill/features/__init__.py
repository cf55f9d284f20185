"""Feature engineering: scaling, bucketing, encoding, feature selection and text vectorization."""
