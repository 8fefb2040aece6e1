"""Builders of the warehouse's tables and reports, as lazy DataFrame plans."""
