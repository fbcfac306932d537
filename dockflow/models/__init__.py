"""Demand modelling with MLlib: split, features, clustering and boosted trees."""
