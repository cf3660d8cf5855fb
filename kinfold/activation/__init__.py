"""Reverse ETL: sync warehouse data to the marketing platform and the CRM."""
