"""Classifiers, their presets, cross-validation and feature selection.

Most learners train all models in a search (one per parameter set and fold) in shared passes over the data.
"""
