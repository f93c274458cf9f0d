"""shoptrail: competitor catalogue monitoring on Spark.

Turns an archive of crawled shop pages (category listings and product pages)
into a clean, append-only product history, and answers assortment, price and
material questions over that history.  The jobs are plain DataFrame plans;
on executors Python only reads HTML and scans markdowns.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
