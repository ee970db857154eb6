"""Weekly disease surveillance and outbreak forecasting on Apache Spark."""

__version__ = "0.1.0"
