"""Preparation of training text: scoring, de-duplication, token counts, encoding, packing
and filters, each as a Spark job over whole tables."""
