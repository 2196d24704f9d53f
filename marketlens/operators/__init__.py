"""DataFrame-to-DataFrame operators."""

KEY = ["provider", "product_id"]
