"""Analyses over the views: sales, production, purchasing, HR, entities,
chart data and session-log jobs."""
