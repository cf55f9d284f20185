"""Frequent itemsets, association rules, sequential patterns and graph community detection."""
