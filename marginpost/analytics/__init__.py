"""Audits and pricing analyses for the dashboard and the pricing team."""
