"""Service desk analysis: callers, queue load and call volume forecasts."""
