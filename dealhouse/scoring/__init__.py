"""Propensity scoring and segmentation for deals, leads, campaign members and accounts."""
