"""Variance analysis: trends, drivers, sales mix, statistical noise and approximate aggregates."""
