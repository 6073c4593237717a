"""Analyses of session behavior, used to evaluate how well the register's rules fit the data."""
