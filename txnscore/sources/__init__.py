"""Readers for transactions and scoring requests, and helpers for job output directories."""
