"""revlens: review analytics on Spark.

Profiles reviewer and product activity, curates multi-sentence reviews of active users and
popular products, splits and tokenizes review text, embeds sentences and reports how varied each
product's positive and negative sentences are, with exact linear-time distance statistics.

Every operator is a DataFrame-to-DataFrame function built from Spark SQL expressions, so Catalyst
plans, prunes and pushes down the whole job.
"""

__version__ = "0.1.0"
