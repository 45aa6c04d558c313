"""Daily temperature series, one per station: calendars, diagnostics and forecasts."""
