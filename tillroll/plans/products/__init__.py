"""Product analytics: sales, returns, pricing and entity resolution of product codes."""
