"""Packing tokenized documents into training sequences of several context sizes."""
