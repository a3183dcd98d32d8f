"""The warehouse models: staging and intermediate views, and the marts built from them."""
