"""Exact evaluation metrics for any table of predictions. Ratios with a zero denominator evaluate to 0."""
