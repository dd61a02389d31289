"""Reports on the stored history: marts, the live view, service levels, time series and weather."""
