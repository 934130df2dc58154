"""Imputation, forecasting and clustering models for job postings."""
