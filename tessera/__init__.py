"""tessera: news classification, film recommendation and basket mining on Spark.

Every operator takes and returns DataFrames (or small model objects backed by
DataFrames) so that Catalyst plans the whole job; nothing data-sized is
collected to the Spark driver.
"""

__version__ = "0.1.0"
