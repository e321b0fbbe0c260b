"""Readers for deliveries, manifests, survey extracts and the catalogue."""
