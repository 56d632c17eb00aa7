"""Preparing text for language-model training: filtering, near-duplicate
removal, benchmark decontamination, secret scans, packing and the scores and
counts these decisions rest on."""
