"""Column names and schemas of the review tables."""

from pyspark.sql import types as T

REVIEW_COLUMNS = ["customer_id", "review_id", "product_id", "star_rating", "review_body"]

REVIEW_SCHEMA = T.StructType(
    [
        T.StructField("customer_id", T.LongType()),
        T.StructField("review_id", T.StringType()),
        T.StructField("product_id", T.StringType()),
        T.StructField("star_rating", T.IntegerType()),
        T.StructField("review_body", T.StringType()),
    ]
)

# The raw feed: one row per delivered review record.
FEED_SCHEMA = T.StructType(
    [
        T.StructField("review_id", T.StringType()),
        T.StructField("marketplace", T.StringType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("product_id", T.StringType()),
        T.StructField("product_parent", T.LongType()),
        T.StructField("product_title", T.StringType()),
        T.StructField("product_category", T.StringType()),
        T.StructField("star_rating", T.IntegerType()),
        T.StructField("helpful_votes", T.IntegerType()),
        T.StructField("total_votes", T.IntegerType()),
        T.StructField("vine", T.StringType()),
        T.StructField("verified_purchase", T.StringType()),
        T.StructField("review_headline", T.StringType()),
        T.StructField("review_body", T.StringType()),
        T.StructField("review_date", T.DateType()),
        T.StructField("loaded_at", T.TimestampNTZType()),
    ]
)

FEED_COLUMNS = [f.name for f in FEED_SCHEMA.fields]

REMOVAL_SCHEMA = T.StructType(
    [
        T.StructField("removal_id", T.LongType()),
        T.StructField("review_id", T.StringType()),
        T.StructField("removed_at", T.TimestampNTZType()),
        T.StructField("reason", T.StringType()),
    ]
)

# Rating classes: positive at or above 4 stars, negative at or below 2; 3 and null are neither.
POSITIVE_MIN_RATING = 4
NEGATIVE_MAX_RATING = 2
