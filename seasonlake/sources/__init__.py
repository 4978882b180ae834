"""Sources of the lake: named readers that yield rows with an integer season, and season arithmetic."""
