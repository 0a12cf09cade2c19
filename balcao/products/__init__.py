"""Product analytics: individual vs. combo sales, name search, best sellers, basket analysis and families."""
