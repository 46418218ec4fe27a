"""Warranty and life-data analysis. Every function takes ``by``, so one job covers all models or components."""
