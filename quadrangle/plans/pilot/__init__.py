"""Pilot design and rollout: campus selection, matched controls, sampling, weighting and portfolio balancing."""
