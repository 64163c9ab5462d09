"""Batch jobs that write their results as workspace datasets."""
