"""Models trained on the catalog: event types, intensities, regions, clusters and forecasts."""
