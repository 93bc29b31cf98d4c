"""Query plan utilities that keep the operators exact on very large tables and skewed keys."""
