"""Spatial operators over DataFrames: grid joins, hulls, pairs, unions and components."""
