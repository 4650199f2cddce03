"""Funnel reports on the journey export.

Unless stated otherwise, reports count every row, including duplicates. Strings are compared
without normalization, and null keys form their own group.
"""
