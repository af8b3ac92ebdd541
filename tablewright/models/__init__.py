"""Regression models and their evaluation.

Every fitted model is a ``pyspark.ml`` transformer that selects its features by column name and adds
a ``prediction`` column. A model fitted on an empty training set predicts null.
"""
