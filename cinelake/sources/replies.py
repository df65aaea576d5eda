"""Stored replies of the movie service: rows with an HTTP `status` and a JSON `body`."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, forall, transform, when
from pyspark.sql.types import ArrayType, StringType, StructType

from cinelake.functions.json_text import (
    parse_json_object,
    mixed_list_as_json,
    mixed_list_as_structs,
    restore_numbers,
    escape_numbers,
)
from cinelake.schemas import build_schema


@dataclass(frozen=True)
class Endpoint:
    """What a kind of request returns: the name of its list, and which statuses are accepted."""

    list_name: str
    only_status_200: bool

    def accepted(self) -> Column:
        """Whether the reply's status allows its body to be used. Null if no answer came."""
        status = col("status")
        return status == 200 if self.only_status_200 else status < 400

    def parse(self, replies: DataFrame, item_schema: StructType) -> DataFrame:
        """Add what each body holds. Columns that are not used later are not computed.

        well_formed: whether the body is a JSON object.
        body_id: the object's own `id`, as text.
        items: its list with the fields of `item_schema`, or null if there is no list.
        """
        body, name = col("body"), self.list_name
        document = col("_document")
        # The typed read gives up on a list with an item that is not an object. Such a list is
        # read again item by item.
        typed = document[name].isNotNull()
        untyped = document.isNotNull()
        schema = build_schema(id=StringType(), **{name: ArrayType(item_schema)})
        return replies.withColumn("_document", parse_json_object(body, schema)).select(
            *replies.columns,
            document.isNotNull().alias("well_formed"),
            document["id"].alias("body_id"),
            when(typed, document[name])
            .when(untyped, mixed_list_as_structs(body, name, item_schema))
            .alias("items"),
        )

    def usable(self, replies: DataFrame, item_schema: StructType) -> DataFrame:
        """The accepted replies that have the list, even an empty one, with `parse`'s columns."""
        parsed = self.parse(replies.filter(self.accepted()), item_schema)
        return parsed.filter(col("items").isNotNull())

    def verbatim(self, replies: DataFrame) -> DataFrame:
        """The usable replies with `body_id` and `item_texts`, the JSON text of each item."""
        body, name = col("_shielded"), self.list_name
        schema = build_schema(id=StringType(), **{name: ArrayType(StringType())})
        document = col("_document")
        # Read as text, a string item loses its quotes. A list that may hold one is read again.
        only_objects = forall(
            document[name], lambda item: item.isNull() | item.startswith("{")
        )
        lookalikes = body.contains('"{') | body.contains('"\\u007')
        texts = when(only_objects & ~lookalikes, document[name])
        texts = texts.otherwise(mixed_list_as_json(body, name))
        parsed = (
            replies.filter(self.accepted())
            .withColumn("_shielded", escape_numbers(col("body")))
            .withColumn("_document", parse_json_object(body, schema))
        )
        return parsed.filter(document[name].isNotNull()).select(
            *replies.columns,
            restore_numbers(document["id"]).alias("body_id"),
            transform(texts, restore_numbers).alias("item_texts"),
        )


NOW_PLAYING = Endpoint("results", only_status_200=False)
BEST_RATED = Endpoint("results", only_status_200=True)
CREDITS = Endpoint("cast", only_status_200=True)
GENRE_LIST = Endpoint("genres", only_status_200=True)
