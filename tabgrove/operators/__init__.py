"""DataFrame transformations that stay parallel under data skew, even when one group holds most of the rows."""
