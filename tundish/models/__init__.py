"""Conversion, timing and spend models.

Rows with identical inputs are interchangeable, so each model is fitted to weighted groups produced
by a single aggregation. The cost per iteration is therefore independent of the number of journeys.
"""
