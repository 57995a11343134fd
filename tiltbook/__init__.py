"""Portfolio risk and attribution reporting on Apache Spark."""

__version__ = "0.1.0"
