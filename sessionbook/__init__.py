"""Maintain a register of exchange trading sessions from daily feeds, using Spark."""

__version__ = "0.1.0"
