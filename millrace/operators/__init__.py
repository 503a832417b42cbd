"""DataFrame-to-DataFrame operators, composed with ``df.transform``."""
