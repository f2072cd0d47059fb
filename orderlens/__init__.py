"""Order analytics on Spark.

Loads raw marketplace exports, builds a one-row-per-order fact table, profiles and cleans
it, and explains customer satisfaction with statistics, logistic models and dashboard
tables. Every job is a Spark DataFrame plan; nothing passes row data through the driver.
"""

__version__ = "0.1.0"
