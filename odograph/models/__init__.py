"""Fuel and coverage models: trained by Spark jobs, saved as tables, applied as expressions."""
