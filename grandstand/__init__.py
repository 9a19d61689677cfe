"""A content-engagement warehouse for a sports-media site, built on PySpark."""
