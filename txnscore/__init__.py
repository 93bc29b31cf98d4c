"""Credit scoring from payment transactions using Apache Spark."""

__version__ = "0.1.0"
