"""Classifiers that are trained on labelled documents and score the corpus in a single scan."""
