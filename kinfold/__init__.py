"""Kinfold: a customer data warehouse on Spark.

Ingests a publisher's source systems into bronze tables, performs identity resolution, and builds
the dimensions, facts, scores and audiences used by marketing and sales.
"""
