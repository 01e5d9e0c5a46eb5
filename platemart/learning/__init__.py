"""Imputation and explanatory models for the listings, trained with Spark MLlib."""
