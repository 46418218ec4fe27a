"""Calendars, diagnostics and forecasts for many time series at once."""
