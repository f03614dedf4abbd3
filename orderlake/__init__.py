"""orderlake: retail order cleaning, loading and reporting on Spark.

The library reads the raw shop tables (shoppers, catalog_products, order_headers,
order_lines, product_reviews, card_payments), validates and loads them into typed
tables, masks payment cards, checks the schema's guarantees and answers the sales
reports.  Everything is written with the DataFrame and SQL APIs so that Catalyst
plans the work and it runs on a cluster as well as on a laptop.
"""

__version__ = "0.1.0"
