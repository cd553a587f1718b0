"""Product analytics: articles, prices, baskets and entity resolution across tills."""
