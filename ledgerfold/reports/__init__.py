"""Finance reports built on the silver and gold models."""
