"""Schema drift detection: the feed's observed fields and JSON types versus the movie schema."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    lit,
    max_by,
    posexplode,
    struct,
    transform,
)

from cinelake.functions.instants import utc_date
from cinelake.functions.json_text import field_types
from cinelake.operators.joins import dimension_join
from cinelake.plans import feed
from cinelake.schemas import FEED_MOVIE_SCHEMA
from cinelake.scratch import materialize


def detect_schema_drift(messages: DataFrame) -> DataFrame:
    """Count well-formed messages per day, field and JSON type, including missing known fields.

    Most messages share a few schemas, so they are counted per schema before fields are exploded.
    """
    aggregates = [
        F.sum("messages").alias("messages"),
        F.min("first_offset").alias("first_offset"),
    ]
    schema_counts = materialize(
        feed.parse_messages(messages, ["id"])
        .filter("well_formed")
        .groupBy(
            utc_date(col("sent_at")).alias("sent_date"),
            field_types(col("value")).alias("sent"),
        )
        .agg(count("*").alias("messages"), F.min("msg_offset").alias("first_offset"))
    )
    missing_defaults = transform(
        lit(FEED_MOVIE_SCHEMA.names),
        lambda name: struct(name.alias("field"), lit("missing").alias("json_type")),
    )
    # Keep the last entry per field, so an observed type overrides the "missing" default.
    fields = (
        schema_counts.select(
            "*", posexplode(concat(missing_defaults, "sent")).alias("place", "entry")
        )
        .groupBy("sent_date", "first_offset", "messages", "entry.field")
        .agg(max_by("entry.json_type", "place").alias("json_type"))
    )
    is_known = col("field").isin(FEED_MOVIE_SCHEMA.names).alias("known")
    field_counts = fields.groupBy("sent_date", "field", "json_type", is_known).agg(
        *aggregates
    )
    daily_totals = schema_counts.groupBy("sent_date").agg(
        F.sum("messages").alias("that_day")
    )
    percentage = (col("messages") / col("that_day") * 100).alias("percentage")
    return dimension_join(field_counts, daily_totals, ["sent_date"]).select(
        *field_counts.columns, percentage
    )
