"""Preparation of training corpora: scoring, deduplication, decontamination, packing and archives."""
