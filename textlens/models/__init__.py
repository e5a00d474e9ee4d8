"""Fitted feature state, classifiers and the detectors built from them."""
