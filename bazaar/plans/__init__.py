"""Retail data-mart plans: conformed staging, dimensions, facts, analytics, dashboards."""
