"""Bronze tables and the silver and gold models built on them."""
