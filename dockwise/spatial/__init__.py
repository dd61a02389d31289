"""Spatial analysis: nearest neighbours, catchments, clustering, rebalancing and site selection."""
