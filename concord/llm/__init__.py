"""Operators for preparing text corpora: filtering, copies, personal data, tokens and packing."""
